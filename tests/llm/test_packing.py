"""Packing: exact ids, gapless sequences, and few of them."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from fundlens.llm import packing
from fundlens.llm.tokens import WordIds, lower_case_encoder, tokenizer_file
from tests.llm.rows import documents, prose


def test_pieces_join_to_the_tokenizers_ids_and_fill_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 200)
    rng = random.Random(2)
    odd = [None, "", " \n ", "It's  3,000 <|endoftext|> a<|endoftext|>b <|ENDoftext|> Ünïcode ß ΑΣ ΑΣ. don't İstanbul é ́x \x1cy 日本語 ½",
           "x" * 9000, "same", "same"]
    texts = [*odd, *(prose(rng, int(rng.lognormvariate(4, 1.4)) + 1, 9999) for _ in range(500)), prose(rng, 9000)]
    pieces = packing.token_pieces(documents(spark, texts, extra="ids"))
    rows = packing.pack_pieces(pieces, ["doc_id", "piece"]).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    own, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 4096 and r.start == len(own[r.doc_id]) == 4096 * r.piece
        own[r.doc_id] += ids
        sequences[r.sequence_id].append((r.offset, r.length))
    assert own == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    total = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
        total += end
    assert len(sequences) <= -(-total // 4096) * 1.05 + 3


def test_rule_picks_the_smallest_sum_of_squares():
    rng, capacity = random.Random(6), 30
    lengths = [rng.randrange(1, 31) for _ in range(300)]
    sequence, _ = packing.sum_of_squares(np.array(lengths), capacity)
    levels: dict[int, int] = {}

    def cost(state):
        counts = defaultdict(int)
        for level in state.values():
            counts[level] += 0 < level < capacity
        return sum(c * c for c in counts.values())

    for length, at in zip(lengths, sequence.tolist()):
        options = [cost(levels | {b: levels.get(b, 0) + length})
                   for b in [*levels, len(levels)] if levels.get(b, 0) + length <= capacity]
        levels[at] = levels.get(at, 0) + length
        assert levels[at] <= capacity and cost(levels) == min(options)


def test_empty_table(spark):
    assert packing.pack_pieces(packing.token_pieces(documents(spark, [])), ["doc_id", "piece"]).count() == 0


def test_a_process_encodes_a_piece_once():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        specification = file.read()
    assert lower_case_encoder(specification) is lower_case_encoder(specification)
    encoded = []
    known = WordIds(lambda word: encoded.append(word) or [len(word)] * len(word))
    for words, ids, counts in (["a", "ccc", "a"], [1, 3, 3, 3, 1], [1, 3, 1]), ([], [], []), (["bb", "ccc", ""], [2, 2, 3, 3, 3], [2, 3, 0]):
        found = known(words)
        assert [part.tolist() for part in found] == [ids, counts]
    assert encoded == ["a", "ccc", "bb", ""]
