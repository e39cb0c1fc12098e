"""Dialogue repair, periodic runs and sharding against brute force. All texts and chats are made up."""

import hashlib
import itertools
import random

import numpy as np
import pytest

from panelkit.llm import dialogue_repair, periodic_runs, sharding, substring_dedup

RUN = (6, 3)


def brute_runs(words, min_words, min_periods):
    found = []
    for q in range(1, len(words) // min_periods + 1):
        for start in range(len(words)):
            if start and start + q <= len(words) and words[start - 1] == words[start + q - 1]:
                continue
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            part = words[start:end]
            if end - start >= max(min_words, min_periods * q) and not any(part[d:] == part[:-d] for d in range(1, q)):
                found.append((start, end - start, q))
    return sorted(found)


def test_runs_of_random_words():
    rng = random.Random(4)
    for _ in range(400):
        words = [b"%d" % rng.randrange(rng.choice((1, 2, 3))) for _ in range(rng.randint(0, 40))]
        words += words[-rng.randint(1, 7):] * rng.randint(0, 5)
        assert periodic_runs.find_runs(words, *RUN) == brute_runs(words, *RUN)


def test_collapsed_texts(spark):
    texts = ["x " + "la  la\n" * 20 + "end", "a b c " * 8, None, "", " \t", "short", "é ü " * 30 + "é", "one two " * 11]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.row.doc_id: (r.text, r.n_words, [tuple(x) for x in r.runs]) for r in periodic_runs.collapse_periodic_runs(docs).collect()}
    assert got == {0: ("x la end", 42, [(1, 40, 1)]), 1: ("a b c", 24, [(0, 24, 3)]), 2: ("", 0, []), 3: ("", 0, []), 4: ("", 0, []),
                   5: ("short", 1, []), 6: ("é ü", 61, [(0, 61, 2)]), 7: ("one two " * 10 + "one two", 22, [])}
    assert periodic_runs.collapse_periodic_runs(docs.limit(0)).count() == 0


def brute_repair(steps):
    """The cheapest audit of all edits, with up to two insertions in each gap (more never help)."""
    best = None
    gaps = ["", "I", "II"]
    for edits in itertools.product("KRD", repeat=len(steps)):
        for inserted in itertools.product(gaps, repeat=len(steps) + 1):
            audit = inserted[0] + "".join(e + g for e, g in zip(edits, inserted[1:]))
            cost = 3 * audit.count("I")
            out, rows = [], iter(steps)
            for edit in audit:
                initial, fault = next(rows) if edit != "I" else ("?", "-")
                if edit == "D":
                    cost += 4
                    continue
                if fault in "bd":
                    break
                cost += 3 * (edit == "R") + 3 * (fault == "t")
                out.append(initial if edit == "K" else "?")
            else:
                first = len(out) % 2
                fits = all(o in ("?", "ua"[(i - first) % 2]) for i, o in enumerate(out) if i >= first)
                if fits and (not first or out[0] == "s" and len(out) > 1):
                    best = min(best or (cost, audit), (cost, audit))
    return best


def test_cheapest_repairs():
    rng = random.Random(2)
    for n in [0, 1, 2, 3] * 12:
        steps = [(rng.choice("suax"), rng.choice("---tbd")) for _ in range(n)]
        ways = dialogue_repair.lightest_repairs("".join(map("".join, steps)))
        assert min(ways[0, end] for end in (0, 3)) == brute_repair(steps)


def test_blocks_give_the_same_repair():
    rng = random.Random(6)
    solve = dialogue_repair.lightest_repairs
    for _ in range(60):
        steps = ["".join((rng.choice("suuaax"), rng.choice("-----tbd"))) for _ in range(30)]
        cut = rng.randint(1, 9)
        blocks = [solve("".join(steps[i:i + cut])) for i in range(0, 30, cut)]
        assert dialogue_repair.joined_repairs(blocks) == solve("".join(steps))


def test_repaired_turns(spark):
    chat = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 3, "bot", "Yo"), (2, None, "assistant", "So?"), (2, 5, "system", "Be kind."),
            (3, 1, "user", " "), (None, 7, None, None), (4, 1, "system", "S."), (4, 2, "user", "Q?"), (4, 3, "assistant", "A!")]
    turns = spark.createDataFrame(chat, "conv_id long, turn long, role string, text string").repartition(3)
    reports, repaired = dialogue_repair.repair_dialogues(turns)
    got = {r.conv_id: tuple(r)[1:] for r in reports.collect()}
    # Gaps, blank, duplicate, truncated, illegal, cost, edits.
    assert got == {1: (1, 0, 1, 1, 2, 10, "KDR"), 2: got[2], 3: (0, 1, 0, 0, 0, 4, "D"),
                   None: (0, 1, 0, 0, 0, 4, "D"), 4: (0, 0, 0, 0, 0, 0, "KKK")}
    assert got[2][-2:] == brute_repair([("a", "-"), ("s", "-")])
    lines = {}
    for r in repaired.orderBy("place").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines[1] == ["user:Hi.", "assistant:Yo"] and lines[4] == ["system:S.", "user:Q?", "assistant:A!"] and set(lines) == {1, 2, 4}
    digests = {r.conv_id: r.sha256 for r in dialogue_repair.dialogue_digests(repaired).collect()}
    assert digests == {i: hashlib.sha256("\n".join(x).encode()).hexdigest() for i, x in lines.items()}
    none, nothing = dialogue_repair.repair_dialogues(turns.limit(0))
    assert none.count() == nothing.count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 16, 17, 1000])
def test_permutation(n):
    numbers = np.arange(n)
    images = sharding.permuted(numbers, n, seed=9)
    assert sorted(images) == list(numbers) and (sharding.permuted(images, n, 9, inverse=True) == numbers).all()


def test_shards(spark, scratch):
    rows = [(i, f"t{i}") for i in range(98)] + [(None, "x"), (5, "again"), (5, "again")]
    table = spark.createDataFrame(rows, "doc_id long, shard string")
    sharded = sharding.shard_rows(table, ["doc_id"], shards=7, seed=3)
    got = sorted((r.row.shard, r.number, r.shard, r.slot) for r in sharded.collect())
    assert got == sorted((r.row.shard, r.number, r.shard, r.slot) for r in sharding.shard_rows(
        table.repartition(5), ["doc_id"], shards=7, seed=3).collect())
    assert sorted(x[2:] for x in got) == sorted((i % 7, i // 7) for i in range(101))
    shard, slot = sharding.places(np.array([x[1] for x in got]), 101, 7, seed=3)
    assert [x[2:] for x in got] == list(zip(shard, slot))
    assert (sharding.row_numbers(shard, slot, 101, 7, seed=3) == [x[1] for x in got]).all()
    sharding.write_shards(sharded, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").where("shard = 2").count() == 15
    assert sharding.shard_rows(table.limit(0), ["doc_id"], shards=7).count() == 0


def test_passages_where_ids_say_nothing(spark):
    # Without keys, a few of so many texts under one id would lose each other's words.
    prose = lambda i, n: " ".join(f"w{i}x{j}" for j in range(n))
    rows = [(None if i % 2 else 7, f"{prose(i, 5)} {prose('same', 40)}" if i < 3 else prose(i, 40)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = substring_dedup.drop_repeated_passages(docs).collect()
    assert sorted((r.doc_id is None, r.text) for r in got) == sorted(
        (d is None, prose(i, 5) if i < 3 else t) for i, (d, t) in enumerate(rows))
