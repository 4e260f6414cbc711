"""Packing, conversation repair and spelling variants on small made-up tables with odd rows."""

import heapq
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import conversation_repair, sequence_packing, spelling_variants


# ---------------------------------------------------------------- packing

@pytest.mark.parametrize("counts", [
    {}, {1: 10 ** 9}, {1024: 3}, {600: 50, 400: 20, 3: 7}, {513: 4}, {341: 9, 342: 3, 1: 2},
    Counter(random.Random(1).choices(range(1, 1025), k=2000)), Counter(random.Random(2).choices(range(200, 500), k=2000))])
def test_fill_places_every_piece_once(counts):
    filled = sequence_packing.fill(dict(counts), 1024)
    placed = Counter()
    for s in filled:
        assert s.count > 0 and s.gap >= 0 and sum(n * copies for n, copies in s.lengths) + s.gap == 1024
        for n, copies in s.lengths:
            placed[n] += copies * s.count
    assert placed == Counter(counts)
    least = max(math.ceil(sum(n * count for n, count in counts.items()) / 1024),
                sum(count for n, count in counts.items() if n > 512))
    assert sum(s.count for s in filled) <= 1.06 * least


def test_exact_complement_respects_what_is_at_hand():
    left = np.zeros(101, int)
    left[[10, 20, 35]] = 1, 1, 2
    index = sequence_packing.sums(left)
    closed = [sequence_packing.exact_complement(gap, left, index) for gap in (0, 35, 55, 65, 70, 80, 20, 40, 95)]
    assert closed == [[], [35], [35, 20], [35, 20, 10], [35, 35], [35, 35, 10], [20], None, None]


def test_packed_texts_round_trip(spark):
    # made-up texts; one holds a special token's name
    texts = [None, "", "a river", "a river", "<|endoftext|> of <|ENDOFTEXT|>", "été ½ 漢字 🙂\u0085\n\n x", "word " * 5000, "x" * 3000]
    texts += [" ".join(random.Random(i).choices("the stone and house".split(), k=20 * i)) for i in range(60)]
    documents = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "no id", None, None)],
                                      "doc_id bigint, text string, length string, piece int").repartition(3)
    folder = os.environ["TOKENIZER_DIR"]
    file = os.path.join(folder, "byte_bpe_50k.json")
    pieces = sequence_packing.token_pieces(documents, file, os.path.join(folder, "byte_bpe_50k.tiktoken"), 2, 256).cache()
    packed = sequence_packing.pack(pieces, 256).cache()
    rows = sorted(packed.collect(), key=lambda r: (r.id is None, r.id, r.piece))
    tokenizer = Tokenizer.from_file(file)
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in [*enumerate(texts), (None, "no id")]}
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist()
                 for r in sequence_packing.training_sequences(packed).collect()}
    joined = {i: [] for i in expected}
    for r in rows:
        assert r.start == len(joined[r.id]) and (r.length == 256 or r.piece == 0)
        joined[r.id] += sequences[r.sequence_id][r.offset:r.offset + r.length]
    assert joined == expected
    assert sum(map(len, sequences.values())) == sum(map(len, expected.values())) and max(map(len, sequences.values())) <= 256
    assert sequence_packing.pack(pieces.limit(0), 256).count() == 0


# ---------------------------------------------------------------- conversation repair

def cheapest_by_trying(turns):
    """Cost and letters by a search over all ways in order of cost, then letters."""
    waiting, seen = [(0, "", 0, 0)], set()
    while True:
        cost, letters, at, state = heapq.heappop(waiting)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        if at == len(turns) and state in (0, 3):
            return cost, letters
        due = 3 if state == 2 else 2
        heapq.heappush(waiting, (cost + 2, letters + "I", at, due))
        if at < len(turns):
            initial, flaw = turns[at]
            heapq.heappush(waiting, (cost + 3, letters + "D", at + 1, state))
            if flaw in (conversation_repair.SOUND, conversation_repair.TRUNCATED):
                cost += flaw == conversation_repair.TRUNCATED
                heapq.heappush(waiting, (cost + 2, letters + "R", at + 1, due))
                if initial == "s" and state == 0:
                    heapq.heappush(waiting, (cost, letters + "K", at + 1, 1))
                if initial == {2: "u", 3: "a"}[due]:
                    heapq.heappush(waiting, (cost, letters + "K", at + 1, due))


def test_cheapest_edits_in_one_and_several_blocks():
    chosen = random.Random(3)
    for _ in range(600):
        turns = [(chosen.choice("suaua "), chosen.choice([0, 0, 0, 1, 2, 3])) for _ in range(chosen.randint(0, 40))]
        search = conversation_repair.Search()
        for turn in turns:
            search.add(*turn)
        assert search.result() == cheapest_by_trying(turns)


def test_conversations_are_repaired(spark):
    # made-up chat turns
    turns = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Why"),
             (2, 0, "system", "Be kind."), (2, 1, "user", None), (3, None, None, "Lost."), (3, 7, "assistant", " \n"),
             (None, 1, "user", "Who?"), (None, 2, "assistant", "I.")]
    rows = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id bigint, turn int, role string, text string, id string")
    plans = conversation_repair.plan_repairs(rows).cache()
    assert {r.id: tuple(r)[1:] for r in plans.collect()} == {
        1: (2, 0, 1, 1, 1, 6, "KKDD"), 2: (0, 1, 0, 0, 0, 6, "DD"), 3: (0, 1, 0, 0, 1, 6, "DD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = conversation_repair.repaired_turns(rows, plans).collect()
    assert sorted((r.id or 0, r.position, r.role, r.text) for r in repaired) == [
        (0, 1, "user", "Who?"), (0, 2, "assistant", "I."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!")]
    assert conversation_repair.plan_repairs(rows.limit(0)).count() == 0


def test_inserted_and_changed_turns(spark):
    turns = [(1, 0, "user", "One."), (1, 1, "user", "Two."), (1, 2, "assistant", "Three."), (2, 0, "assistant", "Yes."),
             (2, 1, "assistant", "No.")]  # made-up chat turns
    rows = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    plans = conversation_repair.plan_repairs(rows)
    repaired = [(r.id, r.edit, r.role, r.text) for r in
                conversation_repair.repaired_turns(rows, plans).orderBy("id", "position").collect()]
    assert repaired == [(1, "K", "user", "One."), (1, "I", "assistant", ""), (1, "K", "user", "Two."), (1, "K", "assistant", "Three."),
                        (2, "R", "user", "Yes."), (2, "K", "assistant", "No.")]


# ---------------------------------------------------------------- spelling variants

def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("tile", [2, 512])
def test_variants_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling_variants, "TILE_WORDS", tile)
    chosen = random.Random(5)
    words = {"".join(chosen.choices("abé", k=chosen.randint(3, 7))): chosen.choice([1, 2, 9, 60, 400]) for _ in range(300)}
    got = spelling_variants.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert sorted(map(tuple, got)) == sorted(
        ((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()), key=lambda r: r[0])


def test_words_of_odd_texts(spark):
    rows = [("Hügelland HÜGELLAND hügelland",), (None,), ("",), ("short été",), ("Hügelland2hügelland",), ("x" * 100_000,)]
    documents = spark.createDataFrame([(*r, "clash") for r in rows * 2], "text string, word string")
    counts = {r.word: r.n for r in spelling_variants.count_words(documents).collect()}
    assert counts == {"hügelland": 8, "hÜgelland": 2, "x" * 100_000: 2}
    assert spelling_variants.variants(documents.limit(0)).count() == 0
