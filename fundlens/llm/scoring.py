"""Log-probability of whole texts under a small causal self-attention model.

Words become subword ids of a public tokenizer. Frequent ids are classes of
their own, the others share classes; attention over the preceding classes
predicts the next class, and counts over the whole corpus give each id's share
of its class after the class before it in the same word. A text is cut into overlapping windows so that every token is
scored once, with the tokens before it as context.

The attention weights learn from every window of every training text: each task
trains on its own share of them, and the weights are averaged between rounds.

The chance of a word is then part the product of its tokens' chances and part
the chance of its first token's class times the word's share of all words that
begin with this class, which knows common words that fall into several tokens.
Both parts are distributions over words, so the mixture is one too.

A plain word-frequency score is computed beside it as the base to compare with.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import checkpointed, corpus_table, fold, utf8
from fundlens.llm.tokens import tokenizer_file
from fundlens.session import shared_dir

#: How byte-level rank files split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The word that stands for the end of a text; no other word is empty.
END = b""
CONTEXT, STRIDE = 32, 16
OWN_CLASSES, SHARED_CLASSES = 111, 16
CLASSES = OWN_CLASSES + SHARED_CLASSES + 1  # the last is the end of a text
#: Words that are encoded in one go.
JOINED_WORDS = 1000
#: Encodes words to all their ids and the number of ids of each.
WordEncoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
#: Windows computed at once, so few that their arrays stay in the processor's cache.
STEP_WINDOWS = 64
#: Characters whose words one block of texts keeps together.
BLOCK_CHARS = 8_000_000
#: Words of blocks whose counts are added up at once, about.
SLICE_WORDS = 500_000
#: How often the tasks' attention weights are averaged while all blocks are gone through once.
ROUNDS = 4
#: Each block is a row group of its own, so readers hold one block at a time and skip those of other rounds.
ONE_BLOCK_A_GROUP = {"parquet.block.size": "1000000", "parquet.block.row.count.limit": "1"}


def rank_word_encoder(ranks: bytes) -> WordEncoder:
    """Encoder of lists of words, each led by a space, from a byte-level rank file; the end gets the next free id.

    It returns all ids in order and the number of ids of each word.
    """
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    opens = np.zeros(len(table) + 1, bool)
    opens[[number for token, number in table.items() if token.startswith(b" ")] + [len(table)]] = True

    def joined(words: list[bytes]) -> np.ndarray:
        """Ids of words that are no end, encoded as one text."""
        ids = np.array(encoding.encode_ordinary((b" " + b" ".join(words)).decode("utf-8", "replace")), np.int32)
        # Words of white space beyond ASCII may run into each other; then fewer ids open a word.
        if np.count_nonzero(opens[ids]) != len(words) and len(words) > 1:
            return np.concatenate([joined([word]) for word in words])
        return ids

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts = [np.zeros(0, np.int32)]
        for end, run in groupby(words, END.__eq__):
            run = list(run)
            parts += [np.full(len(run), len(table), np.int32)] if end else \
                [joined(run[at: at + JOINED_WORDS]) for at in range(0, len(run), JOINED_WORDS)]
        ids = np.concatenate(parts)
        return ids, np.diff(np.flatnonzero(np.append(opens[ids], True)))

    return encode


def number_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words of texts in lower case (A-Z), each one's number in all texts joined, and how many words a text has.

    Every text ends with the empty word.
    """
    # White space at the end of a text makes an empty word follow it; those at its beginning are left out.
    joined = pa.array([text + b" " for text in texts], pa.large_binary()).view(pa.large_string())
    parts = pc.ascii_split_whitespace(pc.ascii_lower(joined))
    words, ends = parts.flatten(), np.diff(parts.offsets).cumsum() - 1
    kept = pc.binary_length(words).to_numpy() > 0
    kept[ends] = True
    numbered = words.filter(pa.array(kept)).view(pa.large_binary()).dictionary_encode()
    return numbered.dictionary.to_pylist(), numbered.indices.to_numpy(), np.diff(np.cumsum(kept)[ends], prepend=0)


def text_windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Lays texts of so many tokens in one line: each token's place, where windows start, and the line's length.

    Each text is led by end marks and filled up to whole windows.
    """
    windows = -(-sizes // STRIDE)
    room = windows * STRIDE + CONTEXT
    start = np.cumsum(room) - room
    place = np.repeat(start + CONTEXT - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    inner = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    return place, np.repeat(start, windows) + STRIDE * inner, int(room.sum()) + 1


def spell(words: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a line of word numbers, and how many each word has; ``ids`` joins those of all words."""
    own = lengths[words]
    first = np.cumsum(lengths) - lengths
    return ids[np.arange(own.sum()) + np.repeat(first[words] - (np.cumsum(own) - own), own)], own


@dataclass
class Tables:
    """A model's weights as windows use them."""

    attention: np.ndarray  # weight of each class for each class that looks back
    distance: np.ndarray  # factor of each place; 0 for later ones
    value: np.ndarray  # with a one at the end, which adds up the weights
    follow: np.ndarray
    output: np.ndarray

    def windows(self, held: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pairs of classes, attention before scaling, values, scales, mixed values and class powers of windows (n, CONTEXT).

        Mixed values have a row for each number of a value, so that scaling runs along the tokens.
        """
        last = held[:, -STRIDE:]
        pair = (last * CLASSES)[:, :, None] + held[:, None]
        weight = self.attention.take(pair)
        weight *= self.distance
        value = self.value.take(held, axis=0)
        mixed = np.empty((value.shape[2], *last.shape), weight.dtype)
        np.matmul(value.transpose(0, 2, 1), weight.transpose(0, 2, 1), out=mixed.transpose(1, 0, 2))
        mixed = mixed.reshape(-1, last.size)
        total, mixed = mixed[-1], mixed[:-1] / mixed[-1]
        powers = mixed.T @ self.output
        powers += self.follow.take(last.ravel(), axis=0)
        return pair, weight, value, total, mixed, np.exp2(powers, out=powers)


@dataclass
class AttentionModel:
    """One attention layer: tables by class, attention by distance, and the share of each id in its class."""

    classes: np.ndarray  # of each id
    log_share: np.ndarray  # (class before, id): natural log of the id's share of its class
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray  # (STRIDE, CONTEXT), later positions masked
    follow: np.ndarray  # score of each class after each class
    output: np.ndarray

    def tables(self) -> Tables:
        """What windows look up, computed once for all of them while the weights stay."""
        two = np.float32(1 / np.log(2))  # powers of two are faster than those of e
        return Tables(np.exp(self.query @ self.key.T), np.exp(self.distance),
                      np.append(self.value, np.ones((CLASSES, 1), np.float32), axis=1), self.follow * two, self.output * two)

    def score(self, ids: np.ndarray, sizes: np.ndarray, words: np.ndarray,
              opening: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Natural logs of three chances at each token: of its class, of the token in its class, of a new word.

        ``sizes`` of the texts in ids, ``words``: where words begin,
        ``opening``: how often a token of each class begins a word.
        """
        ones, opening = np.ones(CLASSES, np.float32), opening.astype(np.float32)
        classes = self.classes[ids]
        before = np.r_[classes[:0], classes[-1:], classes[:-1]]
        before[words] = CLASSES - 1
        place, first, length = text_windows(sizes)
        line = np.full(length, CLASSES - 1, np.intp)
        line[place] = classes
        result, tables = np.ones((2, len(line)), np.float32), self.tables()
        windows = np.lib.stride_tricks.sliding_window_view(line, CONTEXT)
        for at in range(0, len(first), STEP_WINDOWS):
            begin = first[at: at + STEP_WINDOWS]
            # Windows end one token before their targets, so the token itself stays unseen.
            powers = tables.windows(windows[begin + STRIDE - 1])[-1]
            goal = (begin[:, None] + np.arange(CONTEXT, CONTEXT + STRIDE)).ravel()
            total = powers @ ones
            result[0, goal] = powers[np.arange(len(goal)), line[goal]] / total
            result[1, goal] = powers @ opening / total
        group, new = np.log(result[:, place])
        return group, self.log_share[before, ids], new


def group_ids(counts: np.ndarray) -> np.ndarray:
    """Class of each id: the frequent ones alone, the others in classes of like weight; the last id is the end."""
    classes = np.empty(len(counts), np.int16)
    order = np.argsort(-counts[:-1], kind="stable")
    classes[order[:OWN_CLASSES]] = np.arange(OWN_CLASSES)
    rest = order[OWN_CLASSES:]
    weight = np.cumsum(counts[rest] + 0.5)
    classes[rest] = OWN_CLASSES + np.minimum(SHARED_CLASSES - 1, SHARED_CLASSES * weight / weight[-1]).astype(int)
    classes[-1] = CLASSES - 1
    return classes


def log_shares(classes: np.ndarray, counts: np.ndarray, pairs: np.ndarray, trust: float = 20.0) -> np.ndarray:
    """Share of each id in its class after each class, natural log.

    ``pairs``: (class before, id) counts within words, first ids after the end
    class. Rare pairs lean on the id's overall share; unseen ids count half.
    """
    smooth = counts + 0.5
    overall = smooth / np.bincount(classes, smooth, CLASSES)[classes]
    result = np.empty(pairs.shape, np.float32)
    for row, own in zip(result, pairs):
        row[:] = np.log((own + trust * overall) / (np.bincount(classes, own, CLASSES)[classes] + trust))
    return result


#: The trained weights of a model; the other fields are counts.
WEIGHTS = ("query", "key", "value", "distance", "output")


def class_pairs(before: np.ndarray, after: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each other one, given ids and those before them; ids of -1 are not counted."""
    real = after >= 0
    pair = classes[before[real]].astype(np.int64) * CLASSES + classes[after[real]]
    return np.bincount(pair, minlength=CLASSES ** 2).reshape(CLASSES, CLASSES)


def new_model(pairs: np.ndarray, classes: np.ndarray, share: np.ndarray | None, width: int = 16) -> AttentionModel:
    """Predicts by the counted pairs of classes alone until it is trained."""
    rng = np.random.default_rng(0)
    pairs = pairs + 0.1
    pairs += 20 * pairs.sum(axis=0) / pairs.sum()
    return AttentionModel(
        classes, share, *(rng.normal(0, 0.3, (CLASSES, width)).astype(np.float32) for _ in range(3)),
        np.zeros((STRIDE, CONTEXT), np.float32), np.log(pairs / pairs.sum(axis=1, keepdims=True)).astype(np.float32),
        np.zeros((width, CLASSES), np.float32))


def slopes(model: AttentionModel, lines: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
    """How the mean log loss of the real ones among the last STRIDE classes of each line changes with each weight."""
    tables, (_, width), kind = model.tables(), model.value.shape, model.value.dtype
    back, ones = np.ascontiguousarray(model.output.T), np.ones(CLASSES, kind)
    # Two numbers of a value are added as one complex number, which takes half the time.
    double = np.result_type(kind, np.complex64)
    entry = np.arange(CLASSES * width // 2).reshape(CLASSES, -1)
    by_pair, by_value = np.zeros(CLASSES ** 2, kind), np.zeros(CLASSES * width // 2, double)
    by_distance, by_output = np.zeros_like(model.distance), np.zeros_like(model.output)
    share = (real / max(1, real.sum())).astype(kind)
    for at in range(0, len(lines), STEP_WINDOWS):
        some = lines[at: at + STEP_WINDOWS]
        held, goal = some[:, STRIDE - 1: -1], some[:, -STRIDE:].ravel()
        pair, weight, value, scale, mixed, powers = tables.windows(held)
        # The loss changes by power / total, less one at the goal; the total is divided out of the narrow arrays only.
        total = powers @ ones
        part = share[at: at + STEP_WINDOWS].ravel() / total
        powers[np.arange(len(goal)), goal] -= total
        by_output += (mixed * part) @ powers
        to_mixed = np.empty((width + 1, len(goal)), kind)
        np.multiply((powers @ back).T, part / scale, out=to_mixed[:-1])
        np.einsum("ij,ij->j", to_mixed[:-1], -mixed, out=to_mixed[-1])
        to_mixed = to_mixed.reshape(width + 1, len(some), STRIDE).transpose(1, 2, 0)
        to_value = np.matmul(weight.transpose(0, 2, 1), to_mixed[:, :, :-1])
        np.add.at(by_value, entry.take(held, axis=0).ravel(), to_value.ravel().view(double))
        weight *= np.matmul(to_mixed, value.transpose(0, 2, 1))
        np.add.at(by_pair, pair.ravel(), weight.ravel())
        by_distance += (np.ones(len(some), kind) @ weight.reshape(len(some), -1)).reshape(by_distance.shape)
    by_pair = by_pair.reshape(CLASSES, CLASSES)
    return {"query": by_pair @ model.key, "key": by_pair.T @ model.query, "distance": by_distance, "output": by_output,
            "value": by_value.view(kind).reshape(CLASSES, width)}


def train_attention(lines: np.ndarray, classes: np.ndarray, share: np.ndarray | None, steps: int = 500, batch: int = 256,
                    rate: float = 0.02, last_rate: float = 0.0, start: AttentionModel | None = None) -> AttentionModel:
    """Fit by gradient steps on lines of ids (n, CONTEXT + STRIDE); each line predicts its last STRIDE ids.

    Every line is used, and all again until there were ``steps`` steps. Ids of -1
    fill a line and are not predicted. Training goes on from ``start`` if given.
    """
    model = start or new_model(class_pairs(lines[:, -STRIDE - 1: -1], lines[:, -STRIDE:], classes), classes, share)
    real, lines = lines[:, -STRIDE:] >= 0, classes[lines]
    later = np.arange(CONTEXT) > np.arange(CONTEXT - STRIDE, CONTEXT)[:, None]
    model.distance[later] = -1e4
    moments = {name: [np.zeros_like(getattr(model, name)) for _ in range(2)] for name in WEIGHTS}
    steps = max(steps, -(-len(lines) // batch)) if len(lines) else 0
    order = np.resize(np.random.default_rng(0).permutation(len(lines)), (steps, min(batch, len(lines))))
    for step, chosen in enumerate(order, 1):
        slope = slopes(model, lines[chosen].astype(np.intp), real[chosen])
        now = min(1, step / 30) * (rate + (last_rate - rate) * step / (steps + 1))
        for name in WEIGHTS:
            one, two = moments[name]
            one += 0.1 * (slope[name] - one)
            two += 0.01 * (slope[name] ** 2 - two)
            getattr(model, name)[...] -= now / (1 - 0.9 ** step) * one / (np.sqrt(two / (1 - 0.99 ** step)) + 1e-8)
        model.distance[later] = -1e4
    return model


def train_on_blocks(blocks: DataFrame, classes: np.ndarray, share: np.ndarray, inside: np.ndarray, code: str,
                    rate: float = 0.02) -> AttentionModel:
    """Train on all windows of all training texts, in rounds over the blocks.

    In a round each task goes through its blocks from the same weights on, and
    the results are averaged by their numbers of windows. ``inside``: how often each class
    follows each other one within words. ``code``: type of the stored ids.
    """
    spark = blocks.sparkSession

    def lines_of(frames: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        """The windows of each block's training texts."""
        for frame in frames:
            for row in frame.itertuples():
                sizes, taught = np.asarray(row.sizes), ~np.asarray(row.held, bool)
                words = np.frombuffer(row.line, "<i4")[np.repeat(taught, sizes)]
                if len(words):
                    ids, lengths = spell(words, np.frombuffer(row.tokens, code), np.frombuffer(row.lengths, "<i4"))
                    place, begin, length = text_windows(np.add.reduceat(lengths, np.cumsum(sizes[taught]) - sizes[taught]))
                    line = np.full(length, -1, np.int32)
                    line[place] = ids
                    yield np.lib.stride_tricks.sliding_window_view(line, CONTEXT + STRIDE)[begin]

    def summed(run: Callable, of: DataFrame) -> np.ndarray:
        """Sum over all tasks of the array that each of them returns."""
        found = (of.select("sizes", "held", "line", "tokens", "lengths").mapInPandas(run, "place int, value double")
                 .groupBy("place").agg(F.sum("value").alias("value")).toPandas())
        return found.sort_values("place")["value"].to_numpy()

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How often each class that ends a word stands before each that begins the next one."""
        pairs = np.zeros(CLASSES ** 2)
        for row in (row for frame in frames for row in frame.itertuples()):
            words = np.frombuffer(row.line, "<i4")[np.repeat(~np.asarray(row.held, bool), np.asarray(row.sizes))]
            kinds, ends = classes[np.frombuffer(row.tokens, code)].astype(np.int64), np.frombuffer(row.lengths, "<i4").cumsum()
            # The end of a text stands before the first one too.
            last = np.append(CLASSES - 1, kinds[ends - 1][words[:-1]])[:len(words)]
            pairs += np.bincount(last * CLASSES + kinds[np.append(0, ends[:-1])][words], minlength=CLASSES ** 2)
        yield pd.DataFrame({"place": np.arange(pairs.size), "value": pairs})

    pairs = summed(count, blocks)
    model = new_model(inside + (pairs.reshape(CLASSES, CLASSES) if len(pairs) else 0), classes, share)
    rounds = sorted(r["round"] for r in blocks.select("round").distinct().collect())
    for number, now in enumerate(rounds):
        shared = spark.sparkContext.broadcast(replace(model, log_share=None))
        first, last = (rate * (1 - n / len(rounds)) for n in (number, number + 1))

        def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, windows = replace(shared.value, **{name: getattr(shared.value, name).copy() for name in WEIGHTS}), 0
            for lines in lines_of(frames):
                own = train_attention(lines, own.classes, None, rate=first, last_rate=last, start=own)
                windows += len(lines)
            values = np.concatenate([getattr(own, name).ravel() for name in WEIGHTS]).astype(float)
            yield pd.DataFrame({"place": np.arange(len(values) + 1), "value": np.append(values, 1) * windows})

        *values, windows = summed(train, blocks.where(F.col("round") == now))
        if windows:
            values = (np.array(values) / windows).astype(np.float32)
            for name in WEIGHTS:
                shape = getattr(model, name).shape
                part, values = np.split(values, [np.prod(shape)])
                setattr(model, name, part.reshape(shape))
    return model


def word_blocks(docs: DataFrame, encoder_of: Callable[[], WordEncoder], code: str) -> DataFrame:
    """Texts as numbers of words, in blocks that each hold their distinct words once.

    ``docs``: (id, text, held_out). Per block: its texts' ids, sizes and folds,
    the words, their counts in training texts, their numbers of subword ids, the
    joined ids (of type ``code``) and the joined word numbers. Every text ends with
    the empty word. ``round`` deals the blocks to the rounds of training.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, turn = encoder_of(), TaskContext.get().partitionId()
        for frame in frames:
            texts, out, ids = utf8(frame["text"]), frame["held_out"].to_numpy(bool), frame["id"].to_numpy()
            # Blocks of like size: each trains for the same least number of steps.
            ends = np.cumsum([len(t) for t in texts])
            parts = -(-ends[-1:] // BLOCK_CHARS)
            volume = np.maximum(ends - 1, 0) * parts // np.maximum(ends[-1:], 1)
            for block in np.unique(volume):
                own = np.flatnonzero(volume == block)
                words, line, sizes = number_words([texts[i] for i in own])
                counts = np.bincount(line[np.repeat(~out[own], sizes)], minlength=len(words))
                tokens, lengths = encoder(words)
                turn += 1
                yield pd.DataFrame({"block": [uuid.uuid4().int >> 65], "round": [turn % ROUNDS], "ids": [ids[own]], "held": [out[own]],
                                    "sizes": [sizes], "words": [b"\n".join(words)], "counts": [counts.astype("<i4").tobytes()],
                                    "lengths": [lengths.astype("<i4").tobytes()], "tokens": [tokens.astype(code).tobytes()],
                                    "line": [line.astype("<i4").tobytes()]})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(run, f"block long, round int, ids array<{kind}>, held array<boolean>, sizes array<long>, "
                                 "words binary, counts binary, lengths binary, tokens binary, line binary")


def word_totals(blocks: DataFrame) -> DataFrame:
    """Counts of words in all training texts, for each block and as a list of all words that these texts have.

    Words are dealt to slices by their checksum, so that a slice adds up the counts of its words over all blocks;
    there are more slices where blocks have more words. Rows with a block have the places of its words of one slice and
    their total counts; those without have a slice's words, joined by line ends, and their total counts.
    """
    entries = blocks.agg(F.coalesce(F.sum(F.octet_length("counts")), F.lit(0))).first()[0] // 4
    slices = entries // SLICE_WORDS + 1

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                words = row.words.split(b"\n")
                place = np.fromiter(map(crc32, words), np.int64, len(words)) % slices
                order = np.argsort(place, kind="stable")
                chosen, begin = np.unique(place[order], return_index=True)
                own, counts = np.array(words, object)[order], np.frombuffer(row.counts, "<i4")[order]
                parts = [slice(*ends) for ends in zip(begin, np.append(begin[1:], len(order)))]
                yield pd.DataFrame({"slice": chosen, "block": row.block, "places": [order[p].astype("<i4").tobytes() for p in parts],
                                    "words": [b"\n".join(own[p]) for p in parts], "counts": [counts[p].tobytes() for p in parts]})

    def add_up(part: pd.DataFrame) -> pd.DataFrame:
        numbered = pa.array(b"\n".join(part["words"]).split(b"\n"), pa.large_binary()).dictionary_encode()
        number, words = numbered.indices.to_numpy(), np.array(numbered.dictionary.to_pylist(), object)
        total = np.bincount(number, np.frombuffer(b"".join(part["counts"]), "<i4"), len(words)).astype("<i8")
        ends = np.cumsum(part["counts"].map(len).to_numpy() // 4)
        found = [total[own].tobytes() for own in np.split(number, ends[:-1])]
        known = total > 0
        return pd.DataFrame({"block": pd.array([*part["block"], None], "Int64"), "places": [*part["places"], None],
                             "words": [None] * len(part) + [b"\n".join(words[known])], "totals": [*found, total[known].tobytes()]})

    return (blocks.select("block", "words", "counts")
            .mapInPandas(deal, "slice long, block long, places binary, words binary, counts binary")
            .groupBy("slice").applyInPandas(add_up, "block long, places binary, words binary, totals binary"))


def score_texts(docs: DataFrame, held_out: str = "held_out", ranks: str | None = None,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text; rows where ``held_out`` is true teach nothing.

    Returns (id, held_out, n_tokens, n_known, train_tokens, base_score, score).
    Tokens are words in lower case (A-Z) and one end; null and blank texts have
    the end alone. ``base_score`` sums log10((c + 0.5) / (N + 0.5 (V + 1))) over
    the tokens, with counts from all training texts. ``score`` is the attention
    model's log10 probability. Counts and attention weights learn from all
    training texts.
    """
    spark = docs.sparkSession
    with open(ranks or tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        rank_file = spark.sparkContext.broadcast(file.read())
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"))
    kind = source.schema["id"].dataType.simpleString()
    folder = f"{shared_dir(spark)}/word-blocks-{uuid.uuid4().hex}"
    size = len(rank_file.value.splitlines()) + 1
    code = "<u2" if size <= 1 << 16 else "<i4"
    (word_blocks(source, lambda: rank_word_encoder(rank_file.value), code)
     .write.options(compression="zstd", **ONE_BLOCK_A_GROUP).parquet(folder))
    blocks = spark.read.parquet(folder)
    totals_folder = f"{shared_dir(spark)}/word-totals-{uuid.uuid4().hex}"
    word_totals(blocks).write.option("compression", "zstd").parquet(totals_folder)
    totals = spark.read.parquet(totals_folder)
    known = totals.where("block is null and octet_length(totals) > 0").select("words", "totals")

    def sizes_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts = np.frombuffer(b"".join(frame["totals"]), "<i8")
            yield pd.DataFrame({"tokens": [counts.sum()], "words": [len(counts)], "once": [np.count_nonzero(counts == 1)]})

    tokens, distinct, once = (known.mapInPandas(sizes_of, "tokens long, words long, once long")
                              .agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "words", "once"))).first())
    # Words seen once are as many as unseen ones to come; twice that is left to the spelling.
    word_share = max(0.5, 1 - 2 * once / max(1, tokens))

    def subwords(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Counts of (id before, id) within words; the end's id stands before the first."""
        encoder = rank_word_encoder(rank_file.value)
        for row in (row for frame in frames for row in frame.itertuples()):
            ids, sizes = encoder(row.words.split(b"\n"))
            before = np.r_[ids[:0], ids[-1:], ids[:-1]].astype(np.int64)
            before[np.cumsum(sizes) - sizes] = size - 1
            pair, place = np.unique(before * size + ids, return_inverse=True)
            yield pd.DataFrame({"before": pair // size, "id": pair % size,
                                "n": np.bincount(place, np.repeat(np.frombuffer(row.totals, "<i8"), sizes))})

    pairs = checkpointed(known.mapInPandas(subwords, "before long, id long, n double")
                         .groupBy("before", "id").agg(F.sum("n").alias("n")))
    counts, after = np.zeros(size), np.zeros((CLASSES, size))
    single = pairs.groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts[single["id"].to_numpy(int)] = single["n"]
    classes = group_ids(counts)
    named = spark.createDataFrame(pd.DataFrame({"before": np.arange(size), "class": classes.astype(np.int64)}))
    grouped = pairs.join(F.broadcast(named), "before").groupBy("class", "id").agg(F.sum("n").alias("n")).toPandas()
    after[grouped["class"].to_numpy(int), grouped["id"].to_numpy(int)] = grouped["n"]
    shares = log_shares(classes, counts, after)
    openings = np.bincount(classes, after[CLASSES - 1], CLASSES)  # words that begin with each class
    opening = (openings + 0.5) / (np.bincount(classes, counts, CLASSES) + 1)

    inside = np.zeros((CLASSES, CLASSES))
    np.add.at(inside.T, classes, after.T)
    inside[-1] = 0  # these begin words
    model = spark.sparkContext.broadcast(train_on_blocks(blocks, classes, shares, inside, code))

    def score(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        ids, lengths = np.frombuffer(row["tokens"], code), np.frombuffer(row["lengths"], "<i4")
        count = np.zeros(len(lengths), np.int64)
        count[np.frombuffer(b"".join(found["places"]), "<i4")] = np.frombuffer(b"".join(found["totals"]), "<i8")
        base = np.log10((count + 0.5) / (tokens + 0.5 * (distinct + 1)))
        first_ids = ids[np.cumsum(lengths) - lengths]
        share = np.log(np.maximum(count, 1e-300) * word_share / np.maximum(1, openings[classes[first_ids]]))
        line, sizes = np.frombuffer(row["line"], "<i4"), np.asarray(row["sizes"])
        opens = np.cumsum(sizes) - sizes
        log_open, log_inside = np.log(opening), np.log(1 - opening)
        scores = []
        for some in np.array_split(np.arange(len(sizes)), max(1, len(line) // 200_000)):
            if not len(some):
                continue
            words = line[opens[some[0]]: opens[some[-1]] + sizes[some[-1]]]
            spelt, own = spell(words, ids, lengths)
            begin = opens[some] - opens[some[0]]
            starts = np.cumsum(own) - own
            group, inside, new = model.value.score(spelt, np.add.reduceat(own, begin), starts, opening)
            kind_of = classes[spelt]
            first_class = group[starts] + log_open[kind_of[starts]] - new[starts]
            spelled = group + inside + log_inside[kind_of]
            spelled[starts] = first_class + inside[starts]
            # A word ends where the next begins; nothing follows the end of a text.
            ends = np.append(new[starts[1:]], 0)
            ends[np.append(begin[1:], len(words)) - 1] = 0
            chance = np.add.reduceat(spelled, starts, dtype=float) + ends
            chance = np.logaddexp(chance + np.log(1 - word_share), first_class + share[words])
            scores.append(np.add.reduceat(chance, begin) / np.log(10))
        return pd.DataFrame({
            "id": row["ids"], "held_out": row["held"], "n_tokens": sizes,
            "n_known": np.add.reduceat((count > 0)[line].astype(np.int64), opens), "train_tokens": tokens,
            "base_score": np.add.reduceat(base[line], opens), "score": np.concatenate(scores)})

    # A group is one block, so no more than one is handed to Python at a time.
    return (blocks.drop("round", "words", "counts").groupBy("block")
            .cogroup(totals.where("block is not null").select("block", "places", "totals").groupBy("block"))
            .applyInPandas(score, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                  "base_score double, score double")
            .withColumnRenamed("id", id_col))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a fifth of them is held out of the training."""
    docs = corpus_table(spark, tables_dir, "documents")
    return score_texts(docs.withColumn("held_out", fold(F.col("doc_id"), 5) == 1))
