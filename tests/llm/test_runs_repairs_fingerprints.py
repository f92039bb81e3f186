"""Periodic runs, conversation repair and SimHash groups against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from itertools import groupby

import numpy as np
import xxhash

from shipsync.llm import conversation_repair, periodic_runs, queries, simhash_groups


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every stretch (start, end, period) by comparing all words at all distances."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        for same, group in groupby(words[k] == words[k + period] for k in range(len(words) - period)):
            length = sum(1 for _ in group)
            if same and length >= 3 * period:
                found.setdefault((at, at + length + period), period)
            at += length
    return sorted((start, end, period) for (start, end), period in found.items())


def made_up_words(rng: random.Random, size: int) -> list[int]:
    """Random words, stretches repeated whole or in part, and repeats within repeats."""
    kinds, words = rng.choice([1, 2, 3, 50]), []
    while len(words) < size:
        part = [rng.randrange(kinds) for _ in range(rng.randint(1, 60))]
        part = part[: rng.randint(1, 5)] * rng.randint(1, 12) + part if rng.random() < 0.3 else part
        words += (part * rng.randint(1, 9))[: rng.randint(1, 300)]
    return words[:size]


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        words = made_up_words(rng, rng.randint(1, 400))
        assert periodic_runs.periodic_runs(np.array(words)) == all_runs(words)


def test_runs_and_collapsed_texts(spark, odd_docs):
    rng = random.Random(2)
    texts = {i: " ".join(f"w{w}" for w in made_up_words(rng, rng.randint(1, 300))) for i in range(100, 160)}
    texts[160] = "ha " * 200_000
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    rows = {r.id: r for r in periodic_runs.collapsed_runs(docs).collect()}
    report = {r.doc_id: r for r in queries.collapsed_documents(docs).collect()}
    assert len(rows) == docs.count() and rows[0].text == rows[1].text == "" and rows[160].text == "ha"
    for i, text in texts.items():
        words = text.split()
        runs = [run for run in (all_runs(words) if i < 160 else [(0, 200_000, 1)]) if run[1] - run[0] >= 6]
        assert [tuple(run) for run in rows[i].runs] == [(start, end - start, period) for start, end, period in runs]
        dropped = {k for start, end, period in runs for k in range(start + period, end)}
        assert rows[i].text == " ".join(word for k, word in enumerate(words) if k not in dropped)
        if runs:
            start, end, period = min(runs, key=lambda run: (-(run[1] - run[0]) / run[2], run[0], run[2]))
            assert (report[i].start, report[i].length, report[i].period) == (start, end - start, period)
            assert report[i].exponent_milli == 1000 * (end - start) // period
        else:
            assert (report[i].start, report[i].exponent_milli) == (None, None)
        lines = "".join(f"{start},{end - start},{period}\n" for start, end, period in runs)
        assert report[i].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """(cost, letters, roles) of the best repair of (role, fault), trying edits in order of cost and letters."""
    heap, seen = [(0, "", 0, [])], set()
    while heap:
        cost, letters, at, roles = heapq.heappop(heap)
        last = roles[-1][0] if roles else ""
        if at == len(turns) and last in ("", "a"):
            return cost, letters, roles
        if (at, last) in seen:
            continue
        seen.add((at, last))
        fits = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in ("user", "assistant"):
            if role[0] in fits:
                heapq.heappush(heap, (cost + 5, letters + "I", at, [*roles, role]))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 2, letters + "D", at + 1, roles))
            if fault not in "bd":
                more = 5 if fault == "t" else 0
                if role[:1] and role[0] in fits:
                    heapq.heappush(heap, (cost + more, letters + "K", at + 1, [*roles, role]))
                for new in ("user", "assistant"):
                    if new[0] in fits:
                        heapq.heappush(heap, (cost + more + 1, letters + "R", at + 1, [*roles, new]))


def test_repairs_equal_the_cheapest_of_all(spark):
    rng = random.Random(4)
    # Made-up turns. Their texts are numbered, so that only planted ones repeat.
    rows, want = [(0, turn, "user", "Go on.") for turn in range(300)], {}
    for conversation in range(1, 400):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            rows.append((conversation, turn * rng.randint(1, 2), role, rng.choice(["", " \n", "Same.", f"Text {len(rows)}.", f"Text {len(rows)}! ", f"Text {len(rows)}", None])))
    grouped = groupby(sorted(rows, key=lambda r: (r[0], r[1], r[2] or "", r[3] or "")), key=lambda r: r[0])
    for conversation, turns in grouped:
        seen, faults, texts = set(), [], list(turns)
        for _, _, role, text in texts:
            role, bare = role or "", (text or "").strip()
            faults.append((role, "b" if not bare else "d" if (role, text) in seen else "-" if bare[-1] in ".!?" else "t"))
            seen.add((role, text))
        cost, letters, _ = cheapest_edits(faults)
        letters_of = [fault for _, fault in faults]
        roles = [role[:1] for role, _ in faults]
        numbers = [turn for _, turn, _, _ in texts]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
        want[conversation] = (numbers[-1] - numbers[0] + 1 - len(set(numbers)), *(letters_of.count(f) for f in "bdt"), illegal, cost, letters)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = table.select("conv_id").union(spark.createDataFrame([(-5,)], "conv_id long"))
    report = {r.conv_id: r for r in queries.repaired_conversations(table, ids).collect()}
    empty = report.pop(-5)
    assert tuple(empty)[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert {i: tuple(r)[1:-1] for i, r in report.items()} == want

    repaired = {}
    for r in conversation_repair.repaired_turns(table).collect():
        if r.edit != "D":
            repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for i, r in report.items():
        assert r.repaired_sha256 == hashlib.sha256("\n".join(repaired.get(i, [])).encode()).hexdigest()


def test_many_equal_turns_cost_the_same_in_one_step_and_one_by_one():
    after = conversation_repair.AT_END
    for _ in range(1000):
        after = conversation_repair.costs_before("ut", 1, after)
    assert after == conversation_repair.costs_before("ut", 1000, conversation_repair.AT_END)


def slow_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_docs):
    for row in odd_docs.collect():
        assert simhash_groups.simhash(row.text or "") == slow_fingerprint(row.text or "")


def test_links_equal_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    # Made-up fingerprints: crowds around a few values, chains, and values far from all others.
    prints = {0, 2**64 - 1}
    for _ in range(12):
        middle = rng.getrandbits(64)
        for _ in range(60):
            prints.add(middle ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
            middle ^= (1 << rng.randrange(64)) if rng.random() < 0.2 else 0
    prints = list(prints | {rng.getrandbits(64) for _ in range(300)})
    component = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    table = spark.createDataFrame([(i, p - 2**64 if p >= 2**63 else p) for i, p in enumerate(prints)], "id long, fingerprint long")
    for small in (64, 3):
        monkeypatch.setattr(simhash_groups, "SMALL", small)
        found = dict(map(tuple, simhash_groups.components(simhash_groups.links_within_two_bits(table)).collect()))
        assert [found.get(i, i) for i in range(len(prints))] == component


def test_equal_fingerprints_and_blank_texts_are_one_group(odd_docs):
    groups = {r.id: (r.fingerprint, r.component) for r in simhash_groups.simhash_groups(odd_docs).collect()}
    assert groups[0] == groups[1] == groups[2] == (0, 0) and groups[6] == groups[7] and groups[3][1] == 3


def test_empty_tables_give_no_rows(spark, odd_docs):
    empty = odd_docs.where("doc_id < 0")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for rows in (periodic_runs.collapsed_runs(empty), simhash_groups.simhash_groups(empty), conversation_repair.repair_report(turns), conversation_repair.repaired_turns(turns)):
        assert rows.count() == 0
