"""End-to-end jobs over the input tables.

Every public function here takes ``(spark, tables_dir)``, reads the tables it
needs from that folder and returns the job's result as a DataFrame. Jobs with
sinks (text files, SequenceFiles, tables) write them into a fresh folder under
the session's checkpoint folder and return what they wrote, read back.
"""
