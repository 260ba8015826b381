"""The conversation trie against a plain trie of whole texts. All turns are made up."""

import hashlib
import random

from loglens.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, parent string"
NAMES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def plain_trie(rows):
    convs = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in convs.items()}
    nodes = {p[:d] for p in paths.values() for d in range(len(p) + 1)}
    members = {n: [c for c, p in paths.items() if p[: len(n)] == n] for n in nodes}
    out = []
    for n in nodes:
        below = [m for m in nodes if m[: len(n)] == n]
        children = [m for m in below if len(m) == len(n) + 1]
        leaves = [m for m in below if not any(k[: len(m)] == m and len(k) > len(m) for k in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = ",".join(map(str, sorted(c for c in members[n] if paths[c] == n)))
        out.append((min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children), len(leaves), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def make_turns(seed):
    rng = random.Random(seed)
    paths = [[(rng.choice(["user", "bot", None]), rng.choice(["hi", "né", "", None, "x" * 50])) for _ in range(rng.randrange(1, 14))] for _ in range(12)]
    rows, numbers = [], rng.sample(range(-50, 5000), 60)
    for conv in numbers:
        path = rng.choice(paths)
        path = path[: rng.randrange(1, len(path) + 1)] + rng.choice(paths)[: rng.randrange(4)]
        rows += [(conv, None if i == 0 else i * 3, role, text, 7, "x") for i, (role, text) in enumerate(path)]
    rng.shuffle(rows)
    return rows + [(None, 1, "user", "no conversation", 7, "x")]


def test_trie_matches_plain_trie(spark):
    rows = make_turns(1)
    trie = prefix_trie.conversation_trie(spark.createDataFrame(rows, TURNS))
    assert trie.columns == NAMES
    assert sorted(map(tuple, trie.collect()), key=str) == plain_trie(rows)


def test_copies_long_conversations_and_conversations_without_turns(spark):
    rows = [(c, t, "user", f"turn {t}", 0, "") for c in range(700) for t in range(2)]
    rows += [(5000, t, "user", f"turn {t}", 0, "") for t in range(3000)] + [(5001, 0, "user", "turn 0", 0, "")]
    turns = spark.createDataFrame(rows, TURNS)
    got = {(r.conv_id, r.depth): r for r in prefix_trie.conversation_trie(turns).collect()}
    assert len(got) == 3001
    copies = got[0, 2]
    assert (copies.n_convs, copies.n_children, copies.n_leaves) == (701, 1, 1)
    assert copies.ends_sha256 == hashlib.sha256(",".join(map(str, range(700))).encode()).hexdigest()
    assert (got[5000, 3].parent_conv_id, got[5000, 3000].n_children, got[5000, 1500].saved_bytes) == (0, 0, 0)
    hashes = prefix_trie.turn_hashes(turns.where("conv_id = 5001"))
    trie = prefix_trie.prefix_trie(hashes, spark.createDataFrame([(3,), (5001,)], "conv_id long"))
    assert [(r.conv_id, r.depth, r.n_convs, r.ends_sha256 == hashlib.sha256(b"3").hexdigest()) for r in trie.orderBy("depth").collect()] == [
        (3, 0, 2, True), (5001, 1, 1, False)]


def test_no_turns_no_nodes(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], TURNS)).collect() == []
