"""How the tokens of two tokenizers line up over the same text, and which pairs of ids go together across a corpus.

Both tokenizers get the text behind a space. Character offsets of the first library and spans of the second are coarse
cuts: they say where most tokens end. Tokens that share a character, and bytes that stand for one, are refined by the
bytes they decode to. Where tokens of both end, the text is cut into groups; a link is a pair of tokens that overlap.

Neither tokenizer joins characters across a space between visible characters, so chunks of text are aligned once per
worker (see ``chunks``), many in one call.

The number of links of each id pair is counted over the whole corpus. Tasks look counts up in blocks of bounded size, so
the table of pairs never has to fit into one process.

Defined results: texts that are null or empty, or whose tokens don't spell the text, have no tokens; repeated rows each
get their own result.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerlens.llm.batches import slices
from ledgerlens.llm.chunks import ChunkTable, cut
from ledgerlens.llm.tables import read_documents, work_folder, written
from ledgerlens.llm.tokenizing import binary_rows

CHUNKS_PER_CALL = 4000
PAIRS_PER_BLOCK = 4_000_000
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others, in order, take the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    table = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}
    assert table.keys() == set(ByteLevel.alphabet())
    return table


class Spelling:
    """Byte strings by number, end to end."""

    def __init__(self, items: list[bytes]):
        self.data = np.frombuffer(b"".join(items), np.uint8)
        self.size = np.array([len(x) for x in items], np.int64)
        self.start = np.cumsum(self.size) - self.size

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        size = self.size[numbers]
        to = np.cumsum(size)
        return self.data[np.repeat(self.start[numbers] - to + size, size) + np.arange(size.sum())]


def refined(ends: np.ndarray, starts: np.ndarray, characters: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes.

    ``starts`` and ``ends`` count characters, ``characters`` says at which byte each begins, and ``size`` is how many
    bytes each token decodes to. A coarse end holds where the next token begins at it and both have characters.
    """
    decoded = np.cumsum(size)
    coarse = np.ones(len(ends), bool)
    coarse[:-1] = (ends[:-1] == starts[1:]) & (starts[1:] < ends[1:])
    coarse &= starts < ends
    return np.where(coarse, characters[ends], decoded)


def joined_pairs(first: np.ndarray, second: np.ndarray, link_type: str) -> np.ndarray:
    """Each pair of ids as one unsigned integer, the first id in its upper half."""
    half = np.dtype(link_type).type(4 * np.dtype(link_type).itemsize)
    return first.astype(link_type) << half | second.astype(link_type)


def links_of(batch: pa.RecordBatch) -> np.ndarray:
    """The links of all rows end to end."""
    raw, n = b"".join(batch.column("links").to_pylist()), pc.sum(batch.column("n_links")).as_py()
    return np.frombuffer(raw, f"<u{len(raw) // n}" if n else "<u4")


def _visible(character: str) -> bool:
    return "!" <= character <= "~" or character.isalnum()


class Aligner:
    """Alignment of a tokenizer file (``.json``, byte-level) with a SentencePiece model."""

    def __init__(self, first: str, second: str):
        self.a, self.b = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        of, special = byte_of_character(), {i: t.content.encode() for i, t in self.a.get_added_tokens_decoder().items()}
        size = self.a.get_vocab_size()
        self.a_bytes = Spelling([special.get(i) or bytes(of[c] for c in self.a.id_to_token(i) or "") for i in range(size)])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = Spelling([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        self.decimal = Spelling([str(i).encode() + b"," for i in range(max(size, len(pieces)))])
        # Half the bits of a link hold the first id, the others the second.
        self.link_type = "<u4" if max(size, len(pieces)) <= 1 << 16 else "<u8"
        # Links, the groups as text, and the counts of each chunk, with 1 where its tokens don't spell it.
        self.table = ChunkTable(self._each, [self.link_type, "u1", "<u4"])

    def _each(self, chunks: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        # Chunks that begin and end with a visible character can stand next to each other.
        alone, rest = [], []
        for k, chunk in enumerate(chunks):
            (rest if _visible(chunk[1:2]) and _visible(chunk[-1]) else alone).append(k)
        found: list[list[tuple]] = [[], [], []]
        calls = [rest[k : k + CHUNKS_PER_CALL] for k in range(0, len(rest), CHUNKS_PER_CALL)] + [[k] for k in alone]
        for call in calls:
            for kind, parts in zip(found, self._align([chunks[k] for k in call])):
                kind.append(parts)
        back = np.argsort(np.array([k for call in calls for k in call]))
        out = []
        for kind in found:
            values, sizes = np.concatenate([v for v, _ in kind]), np.concatenate([s for _, s in kind])
            first = (np.cumsum(sizes) - sizes)[back]
            sizes = sizes[back]
            out.append((values[np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(len(values))], sizes))
        return out

    def _align(self, chunks: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Align chunks, each of which begins with a space, as one text."""
        text = "".join(chunks)
        data = np.frombuffer(text.encode(), np.uint8)
        a = self.a.encode(text, add_special_tokens=False)
        b = self.b.encode(text[1:], return_type="offset_mapping")
        a_ids, b_ids = np.array(a.ids, np.int64), np.array(b["ids"], np.int64)
        if not all(np.array_equal(spelling.joined(ids), data) for spelling, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids))):
            if len(chunks) == 1:
                return [(np.empty(0, self.link_type), np.zeros(1, np.int64)), (np.empty(0, np.uint8), np.zeros(1, np.int64)), (np.array([0, 0, 0, 0, 1], np.uint32), np.array([5]))]
            halves = [self._align(chunks[: len(chunks) // 2]), self._align(chunks[len(chunks) // 2 :])]
            return [tuple(np.concatenate(x) for x in zip(*kind)) for kind in zip(*halves)]
        characters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        a_spans, b_spans = (np.fromiter(itertools.chain.from_iterable(x), np.int64).reshape(-1, 2) for x in (a.offsets, b["offsets"]))
        b_spans += 1
        b_spans[0, 0] = 0  # the space that the model adds has no span of its own
        a_ends = refined(a_spans[:, 1], a_spans[:, 0], characters, self.a_bytes.size[a_ids])
        b_ends = refined(b_spans[:, 1], b_spans[:, 0], characters, self.b_bytes.size[b_ids])
        chunk_ends = np.cumsum([len(chunk.encode()) for chunk in chunks])
        kinds = np.zeros(len(data) + 1, np.int8)
        kinds[a_ends] = 1
        kinds[b_ends] += 2
        groups, overlaps = np.flatnonzero(kinds == 3), np.flatnonzero(kinds)
        # Between two neighbouring ends lies exactly one token of each kind.
        links = joined_pairs(a_ids[np.searchsorted(a_ends, overlaps)], b_ids[np.searchsorted(b_ends, overlaps)], self.link_type)

        def sizes(ends: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(ends, chunk_ends, side="right"), prepend=0)

        # The groups as text: ids of both kinds by group, each followed by what parts it from the next.
        side = np.concatenate([np.searchsorted(groups, a_ends) * 2, np.searchsorted(groups, b_ends) * 2 + 1])
        order = np.argsort(side, kind="stable")
        side, ids = side[order], np.concatenate([a_ids, b_ids])[order]
        spelled, ends = self.decimal.joined(ids), np.cumsum(self.decimal.size[ids])
        last = np.flatnonzero(np.diff(side, append=-1))
        spelled[ends[last] - 1] = np.where(side[last] % 2, ord(";"), ord("|"))
        group_ends = ends[last[side[last] % 2 == 1]]
        text_ends = group_ends[np.searchsorted(groups, chunk_ends)]
        counts = np.stack([sizes(a_ends), sizes(b_ends), sizes(groups), sizes(overlaps), np.zeros(len(chunks), np.int64)], 1)
        return [(links, sizes(overlaps)), (spelled, np.diff(text_ends, prepend=0)), (counts.ravel().astype(np.uint32), np.full(len(chunks), 5))]

    def align(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """For each text (with the space before it, or null): its counts, its groups as text, and its links."""
        chunks, first = cut(texts)
        rows = self.table.find(chunks)
        counts, _ = self.table.joined(rows, first, 2)
        counts = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(counts.reshape(-1, 5), axis=0, dtype=np.int64)])
        counts = np.diff(counts[first], axis=0)
        good = counts[:, 4] == 0
        (links, link_starts), (groups, group_starts) = self.table.joined(rows, first), self.table.joined(rows, first, 1)

        def kept(values: np.ndarray, starts: np.ndarray, drop: int) -> pa.Array:
            """The rows of good texts without their last ``drop`` values; nothing for the others."""
            size = np.diff(starts)
            use = np.where(good, np.maximum(size - drop, 0), 0)
            inside = np.repeat(np.tile([True, False], len(size)), np.stack([use, size - use], 1).ravel())
            return binary_rows(values[inside], np.concatenate([[0], np.cumsum(use)]))

        return counts[:, :4] * good[:, None], kept(groups, group_starts, 1).cast(pa.string()), kept(links, link_starts, 0)


@functools.lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    """One aligner for each pair of tokenizers and worker."""
    return Aligner(first, second)


def aligned(docs: DataFrame, first: str, second: str) -> DataFrame:
    """The documents (doc_id, text) with their alignment.

    Columns: doc_id; n_a and n_b, the tokens of each kind; n_groups; n_links; ``groups``, the ids of both kinds in each
    group, as in ``1,2|7;3|8,9``; ``links``, the id pairs of overlapping tokens (see ``joined_pairs``) as little-endian unsigned
    integers, of 32 bits if both vocabularies fit into 16, else of 64.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, groups, links = aligner(first, second).align(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts.T.copy()), groups, links], ["doc_id", *COUNTS, "groups", "links"])

    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).alias("text")
    columns = ", ".join(f"{c} bigint" for c in ("doc_id", *COUNTS))
    return docs.select(F.col("doc_id").cast("bigint"), spaced).mapInArrow(run, f"{columns}, groups string, links binary")


def pair_counts(rows: DataFrame) -> DataFrame:
    """How many links each id pair has in ``rows`` (n_links, links), and whether no pair with its second id has more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        for batch in itertools.chain(slices(batches, "links"), [None]):
            if batch is not None:
                found, n = np.unique(links_of(batch), return_counts=True)
                pairs, back = np.unique(np.concatenate([pairs, found]), return_inverse=True)
                counts = np.bincount(back, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
            if batch is None or len(pairs) > PAIRS_PER_BLOCK:
                half = pairs.dtype.type(4 * pairs.dtype.itemsize)
                first = pairs >> half
                yield pa.record_batch({"first": first.astype(np.int64), "second": (pairs ^ first << half).astype(np.int64), "n": counts})
                pairs, counts = pairs[:0], counts[:0]

    summed = rows.select("n_links", "links").mapInArrow(run, "first bigint, second bigint, n bigint").groupBy("first", "second").agg(F.sum("n").alias("n"))
    most = summed.groupBy("second").agg(F.max("n").alias("most"))
    return summed.join(most, "second").select("first", "second", "n", (F.col("n") == F.col("most")).alias("best"))


@functools.lru_cache(maxsize=1)
def _block(folder: str, link_type: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links in order, their counts and whether they are best, from the Parquet files of one block."""
    fs, path = FileSystem.from_uri(folder)
    files = [f.path for f in fs.get_file_info(FileSelector(path)) if f.path.endswith(".parquet")]
    table = pa.concat_tables([pq.read_table(file, filesystem=fs, partitioning=None) for file in files])
    links = joined_pairs(table["first"].to_numpy(), table["second"].to_numpy(), link_type)
    order = np.argsort(links)
    return links[order], table["n"].to_numpy()[order], table["best"].to_numpy()[order]


def with_pair_scores(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` with ``n_best`` and ``count_sum`` in place of ``links``.

    ``count_sum`` adds up the corpus-wide counts of a row's links; ``n_best`` is how many of them belong to the most
    frequent pair of their second id. ``rows`` must be a written table; ``folder`` is shared and keeps the pair counts.
    """
    counts = written(pair_counts(rows), folder, "pairs")
    blocks = max(1, -(-counts.count() // PAIRS_PER_BLOCK))
    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    names = [c for c in numbered.columns if c != "links"]
    schema = "row bigint, n_best bigint, count_sum bigint"
    scored = None
    for k in range(blocks):
        block = f"{folder}/block-{k}"
        counts.filter(F.pmod(F.xxhash64("first", "second"), F.lit(blocks)) == k).write.parquet(block)

        def run(batches: Iterator[pa.RecordBatch], block: str = block) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "links"):
                links = links_of(batch)
                pairs, n, best = _block(block, links.dtype.str)
                ends = np.concatenate([[0], np.cumsum(batch.column("n_links").to_numpy())])
                sums = np.zeros((2, len(links) + 1), np.int64)
                if len(pairs):
                    at = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
                    known = pairs[at] == links
                    np.cumsum([best[at] & known, np.where(known, n[at], 0)], axis=1, out=sums[:, 1:])
                yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(np.diff(x[ends])) for x in sums)], ["row", "n_best", "count_sum"])

        part = numbered.select("row", "n_links", "links").mapInArrow(run, schema)
        scored = part if scored is None else scored.unionAll(part)
    scored = scored.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return numbered.select(*names).join(scored, "row").drop("row")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its pairs of ids are."""
    tokenizers, work = os.environ["TOKENIZER_DIR"], work_folder(spark, "alignment")
    found = aligned(read_documents(spark, folder), os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = written(found.select("doc_id", *COUNTS, digest.alias("groups_sha256"), "links"), work, "links")
    return with_pair_scores(rows, work).select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
