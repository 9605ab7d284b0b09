"""Sampled subword segmentation with a SentencePiece vocabulary, and its inverse.

Every way to cut a text into pieces of the vocabulary is a path through a
lattice. Its probability is the product of its pieces' weights, which fall with
their rank in the vocabulary. A forward pass sums the weights of all paths that
lead to each position; going backward from the end, pieces are drawn in
proportion to these sums. The draws depend on the seed, the row's key and the
position alone, so a row is cut alike in every run and partitioning.

Pieces do not cross the beginning of a word or line. Each distinct word of a
batch gets one lattice, however long; its sums are rescaled on the way, so that
they stay in range.
Bytes that no piece covers have pieces of their own, so decoding returns every
text as it was, white space and the vocabulary's own space mark included. A
null or empty text has no pieces. Repeated texts are cut differently if their
keys differ. Extra columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ocelot.llm.text_arrays import BASE, INVERSE, Chunk, chunks, mix, powers, span_hashes

MODEL = "piece_bpe_32k.model"
# lengths at which a start that begins no longer piece is given up
STEMS = (2, 3, 4, 5, 6, 8, 10)
# factor for each byte that keeps products of weights in range; it cancels out
PER_BYTE = 100.0
# positions after which the sums of a lattice are rescaled
RESCALED = 32


class Vocabulary(NamedTuple):
    """Pieces as one run of bytes with offsets (by id), and hash, id and weight of those that can be drawn, by hash."""

    data: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    lengths: list[int]
    byte_ids: np.ndarray
    stems: dict[int, np.ndarray]
    bare: np.ndarray


class Lattices(NamedTuple):
    """Edges ordered by the node they end in: where they start, their piece, and a running sum of their chances."""

    source: np.ndarray
    piece: np.ndarray
    chance: np.ndarray
    first: np.ndarray


def load_vocabulary(path: str | None = None, sharpness: float = 1.0) -> Vocabulary:
    """The vocabulary of a SentencePiece model file; higher ``sharpness`` favours frequent pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    size = model.get_piece_size()
    texts, byte_ids, drawn = [], np.zeros(256, np.int32), []
    for k in range(size):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            byte_ids[int(piece[3:5], 16)] = k
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(k) or model.is_unknown(k):
            texts.append(b"")
        else:
            texts.append(piece.replace("▁", " ").encode())
            drawn.append(k)
    drawn.sort(key=lambda k: (-model.get_score(k), k))
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    ids = np.array(drawn)
    hashes = span_hashes(data, offsets[ids], offsets[ids + 1])
    weights = (1.0 / (10 + np.arange(len(ids)))) ** sharpness
    order = np.argsort(hashes)
    bare = np.ones(256, bool)  # bytes without a piece of their own, but for the one by number
    bare[[texts[k][0] for k in drawn if len(texts[k]) == 1]] = False
    stems = {}
    for length in STEMS:
        longer = offsets[ids][offsets[ids + 1] - offsets[ids] > length]
        stems[length] = _marked(span_hashes(data, longer, longer + length))
    return Vocabulary(data, offsets, hashes[order], ids[order].astype(np.int32), weights[order], sorted({len(texts[k]) for k in drawn}), byte_ids, stems, bare)


def _marked(hashes: np.ndarray) -> np.ndarray:
    """A table by the upper 20 bits that tells which hashes may be among these."""
    table = np.zeros(1 << 20, bool)
    table[hashes >> np.uint64(44)] = True
    return table


def units(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """(start, end) of the stretches that are cut for themselves: words with the space before them, and lines."""
    data = chunk.data
    begins = np.zeros(len(data), bool)
    space, line = data == 32, data == 10
    begins[1:] = (space[1:] & ~space[:-1]) | line[:-1] | line[1:]
    begins[chunk.offsets[:-1][chunk.offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(begins)
    return start, np.append(start[1:], len(data))


def lattices(data: np.ndarray, start: np.ndarray, end: np.ndarray, vocabulary: Vocabulary) -> tuple[Lattices, np.ndarray]:
    """The lattices of some stretches of ``data``, and the node where each begins."""
    size = end - start
    base = np.cumsum(size + 1) - (size + 1)
    unit = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(unit)) - np.repeat(np.cumsum(size) - size, size)
    at = start[unit] + place
    node, left = (base[unit] + place).astype(np.int32), np.minimum(size[unit] - place, 127).astype(np.int8)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data[at].astype(np.uint64) + np.uint64(1)) * powers(BASE, len(at)), dtype=np.uint64)))
    inverse = powers(INVERSE, len(at) + 1)
    whole = _marked(vocabulary.hashes)
    bare = np.flatnonzero(vocabulary.bare[data[at]])
    sources, pieces, weights, lengths = [node[bare]], [vocabulary.byte_ids[data[at[bare]]]], [np.full(len(bare), 1e-6 * PER_BYTE)], [np.ones(len(bare), np.int32)]
    alive = np.arange(len(at), dtype=np.int32)
    for length in vocabulary.lengths:
        alive = alive[left[alive] >= length]
        hashes = mix((sums[alive + length] - sums[alive]) * inverse[alive] + np.uint64(length))
        top = hashes >> np.uint64(44)
        maybe = whole[top]
        k, found = alive[maybe], hashes[maybe]
        entry = np.minimum(np.searchsorted(vocabulary.hashes, found), len(vocabulary.hashes) - 1)
        same = vocabulary.hashes[entry] == found
        k, entry = k[same], entry[same]
        sources.append(node[k])
        pieces.append(vocabulary.ids[entry])
        weights.append(vocabulary.weights[entry] * PER_BYTE**length)
        lengths.append(np.full(len(k), length, np.int32))
        if length in vocabulary.stems:
            alive = alive[vocabulary.stems[length][top]]
    source, piece, weight, length = map(np.concatenate, (sources, pieces, weights, lengths))
    target = source + length
    order = np.argsort(target, kind="stable")
    source, piece, weight, target = source[order], piece[order], weight[order], target[order]

    nodes = int(base[-1] + size[-1] + 1)
    first = np.concatenate(([0], np.cumsum(np.bincount(target, minlength=nodes))))
    depth = np.zeros(nodes, np.min_scalar_type(int(size.max())))
    depth[node + 1] = place + 1
    total, chance = np.zeros(nodes), np.zeros(len(source), np.int64)
    total[base] = 1
    reached = depth[target]
    by_depth = np.argsort(reached, kind="stable")
    bounds = np.searchsorted(reached[by_depth], np.arange(1, int(size.max()) + 2))
    going, recent = np.arange(len(size)), np.arange(vocabulary.lengths[-1])
    for position, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), 1):
        edges = by_depth[low:high]
        ends = target[edges]
        group = np.flatnonzero(np.concatenate(([True], ends[1:] != ends[:-1])))
        paths = total[source[edges]] * weight[edges]
        total[ends[group]] = np.add.reduceat(paths, group)
        chance[edges] = np.rint(paths / total[ends] * (1 << 30))
        if position % RESCALED == 0:
            # only the nodes that a later piece can start from matter
            going = going[size[going] > position]
            last = base[going] + position
            total[last[:, None] - recent] /= total[last][:, None]
    return Lattices(source, piece, np.concatenate(([0], np.cumsum(chance))), first), base


def encode(chunk: Chunk, keys: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all rows of a chunk, and where each row's begin; ``keys`` are the rows' 64-bit keys."""
    if not len(chunk.data):
        return np.zeros(0, np.int32), np.zeros(len(chunk.offsets), np.int64)
    start, end = units(chunk)
    _, which, kind = np.unique(span_hashes(chunk.data, start, end), return_index=True, return_inverse=True)
    lattice, base = lattices(chunk.data, start[which], end[which], vocabulary)
    # equal words together, which keeps their lattice in the processor's cache
    order = np.argsort(kind)
    start, end, kind = start[order], end[order], kind[order]
    row = np.searchsorted(chunk.offsets, start, "right") - 1
    key, origin, begin = keys[row], chunk.offsets[row], base[kind]
    node, shift = begin + end - start, start - begin
    out = np.full(len(chunk.data), -1, np.int32)
    while len(node):
        drawn = mix(key + (node + shift - origin).astype(np.uint64) * np.uint64(BASE)) >> np.uint64(34)
        low, high = lattice.chance[lattice.first[node]], lattice.chance[lattice.first[node + 1]]
        edge = np.searchsorted(lattice.chance, low + (drawn.astype(np.int64) * (high - low) >> 30), "right") - 1
        node = lattice.source[edge]
        out[node + shift] = lattice.piece[edge]
        going = node > begin
        node, begin, shift, key, origin = node[going], begin[going], shift[going], key[going], origin[going]
    used = np.flatnonzero(out >= 0)
    return out[used], np.searchsorted(used, chunk.offsets)


def decode(ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows, and where each row's begin."""
    size = vocabulary.offsets[ids + 1] - vocabulary.offsets[ids]
    ends = np.concatenate(([0], np.cumsum(size)))
    return vocabulary.data[np.arange(ends[-1]) + np.repeat(vocabulary.offsets[ids] - ends[:-1], size)], ends[offsets]


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, seed: int = 0) -> DataFrame:
    """Per document: doc_id, pieces (ids), n_pieces, and lossless (does decoding return the text?)."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            for chunk in chunks(batch.column("text"), 1 << 20):
                ids, offsets = encode(chunk, keys[chunk.first : chunk.last], vocabulary)
                data, ends = decode(ids, offsets, vocabulary)
                whole = np.array_equal(data, chunk.data) and np.array_equal(ends, chunk.offsets)
                same = np.full(len(ends) - 1, True) if whole else np.array([np.array_equal(data[a:b], chunk.data[c:d]) for a, b, c, d in zip(ends, ends[1:], chunk.offsets, chunk.offsets[1:], strict=False)])
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[chunk.first : chunk.last], lists, pa.array(np.diff(offsets)), pa.array(same)], ["doc_id", "pieces", "n_pieces", "lossless"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", F.lit(seed)).alias("key"))
    return rows.mapInArrow(encoded, "doc_id long, pieces array<int>, n_pieces long, lossless boolean")


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, text) from (doc_id, pieces); null pieces are an empty text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pieces").fill_null([])
            offsets = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
            data, ends = decode(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), offsets, vocabulary)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([data[a:b].tobytes().decode() for a, b in zip(ends, ends[1:], strict=False)], pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decoded, "doc_id long, text string")
