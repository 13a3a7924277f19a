"""Language identification using one unigram subword model per language.

All languages share a fixed public vocabulary, and each has its own piece probabilities. The likelihood of a text is
the sum over all of its segmentations, computed with the forward algorithm. The probabilities are trained by
expectation maximisation (EM) over the same segmentation lattices.

If a byte pair occurs in no piece, such as a letter followed by a space, every segmentation splits there. The likelihood
therefore factorises over the spans between such pairs, here called words, and each distinct word is scored once.

The model is a table with one row per language. Tasks read it in batches, so the number of languages is not limited.
"""

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, octet_length

from isopleth.joins import join_lookup
from isopleth.llm.arrays import (
    binary_column,
    flat,
    parent_indices,
    concat_ranges,
    runs,
    slice_batches,
)
from isopleth.llm.blocks import SideTable
from isopleth.llm.documents import sample_text_chunks, select_texts, with_text_columns
from isopleth.llm.exchange import checkpoint_table
from isopleth.llm.tokens import vocabulary_path
from isopleth.session import repartition_for_parallelism

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"

_SMOOTHING_WEIGHT = 1e-3
_SLICE_BYTES, _LOT_BYTES = 2 * 2**20, 2**19
_LANGUAGE_BATCH_SIZE = 64


class LanguageBatch(NamedTuple):
    """A batch of languages sorted by name. ``log_pieces`` has one column of piece log probabilities per language."""

    names: np.ndarray
    documents: np.ndarray
    log_pieces: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary trie (see ``_LatticeBuilder``) and a table of piece counts for ``size`` languages."""

    trie: Broadcast
    table: SideTable
    size: int

    @property
    def languages(self) -> list[str]:
        return sorted(
            name
            for batch in self.table.blocks(_LANGUAGE_BATCH_SIZE)
            for name in batch["lang"].to_pylist()
        )

    def blocks(self) -> Iterator[LanguageBatch]:
        """Yield all languages in batches of bounded size."""
        for batch in self.table.blocks(_LANGUAGE_BATCH_SIZE):
            batch = batch.sort_by("lang")
            log_probs = np.stack(
                [_piece_log_probs(counts, self.trie.value) for counts in batch["uses"]],
                axis=1,
            )
            yield LanguageBatch(
                batch["lang"].to_numpy(zero_copy_only=False),
                batch["documents"].to_numpy(),
                log_probs,
            )


def train_language_model(
    labelled: DataFrame,
    vocabulary: str | None = None,
    bytes_per_language: int = 16 * 2**20,
    iterations: int = 3,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``. ``vocabulary`` is the path to a byte-level vocabulary in tiktoken format.

    Each distinct label is a language. Languages with more than ``bytes_per_language`` of text are downsampled to about
    that size by hash-sampling chunks. Rows without a label or text are ignored; if none remain, the model is empty.
    """
    vocab_bytes = vocabulary_path(DEFAULT_VOCABULARY, vocabulary).read_bytes()
    trie = labelled.sparkSession.sparkContext.broadcast(_build_trie(vocab_bytes))
    texts = select_texts(labelled, "make_valid_utf8(string(lang)) AS lang").where(
        "lang IS NOT NULL AND text != ''"
    )
    lang_stats = texts.groupBy("lang").agg(
        count("*").alias("documents"), F.sum(octet_length("text")).alias("bytes")
    )
    lang_stats = checkpoint_table(
        lang_stats.withColumn(
            "uses", lit(None).cast("array<struct<piece: int, times: double>>")
        ),
        "labels",
    )

    large_langs = checkpoint_table(
        lang_stats.where(col("bytes") > min(bytes_per_language, _LOT_BYTES)).select(
            "lang", "bytes"
        ),
        "large",
    )
    texts_with_size = join_lookup(texts, large_langs, "lang", "left").fillna(
        {"bytes": 1}
    )
    sampled = sample_text_chunks(texts_with_size, bytes_per_language / col("bytes"))
    sampled = sampled.selectExpr(
        "lang",
        f"ceil(least(bytes, {bytes_per_language}) / {_LOT_BYTES}) AS lots",
        "text",
    )
    partial_counts = sampled.mapInArrow(
        partial(_count_words, trie),
        "lang string, lots bigint, word binary, times bigint",
    )
    partitioned = repartition_for_parallelism(
        partial_counts.withColumn("lot", expr("pmod(xxhash64(word), lots)")),
        "lang",
        "lot",
    )
    word_counts = partitioned.groupBy("lang", "lot", "word").agg(
        F.sum("times").alias("times")
    )
    word_buckets = checkpoint_table(
        word_counts.groupBy("lang", "lot").agg(
            expr("collect_list(struct(word, times)) AS words")
        ),
        "words",
    )

    model = lang_stats
    e_step = partial(_expected_piece_counts, trie)
    for _ in range(iterations):
        expected_counts = join_lookup(word_buckets, model, "lang").mapInArrow(
            e_step, "lang string, piece int, times double"
        )
        piece_counts = expected_counts.groupBy("lang", "piece").agg(
            F.sum("times").alias("times")
        )
        counts_by_lang = piece_counts.groupBy("lang").agg(
            expr("collect_list(struct(piece, times)) AS uses")
        )
        model = checkpoint_table(
            lang_stats.drop("uses").join(counts_by_lang.hint("merge"), "lang", "left"),
            "languages",
        )
    return LanguageModel(trie, SideTable.of(model), model.count())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its posterior probability.

    Each row is classified independently from its ASCII-lowercased text. Ties are broken by language name. The result
    is ``und`` with score 0 if the text is null or has no letters, or if the model is empty. Existing columns with
    these two names are replaced, and all others are preserved. Empty input returns no rows.
    """

    def make_predictor():
        builder = _LatticeBuilder(**model.trie.value)
        cached_batches = (
            list(model.blocks()) if model.size <= _LANGUAGE_BATCH_SIZE else []
        )
        return lambda texts: _predict(cached_batches or model.blocks(), builder, texts)

    slice_bytes = _SLICE_BYTES * 4 // min(max(model.size, 4), _LANGUAGE_BATCH_SIZE)
    return with_text_columns(
        docs, "lang_pred string, score double", make_predictor, slice_bytes
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Iterable[str] | None = None,
) -> DataFrame:
    """Return the input rows identified as one of ``languages`` (default: any) with a score of at least ``min_score``."""
    other_columns = [name for name in docs.columns if name.lower() != "text"]
    aliased = docs.toDF(
        *(
            f"_{i}" if name in other_columns else "text"
            for i, name in enumerate(docs.columns)
        )
    )
    filtered = identify_language(aliased, model).where(
        (col("score") >= min_score) & (col("score") > 0)
    )
    filtered = (
        filtered
        if languages is None
        else filtered.where(col("lang_pred").isin(list(languages)))
    )
    return filtered.drop("lang_pred", "score").toDF(*docs.columns)


class _LatticeBuilder:
    """Builds segmentation lattices by matching words against the vocabulary trie.

    ``steps[n - 1]`` encodes the transition into trie node n > 0 as parent * 256 + byte.
    """

    def __init__(self, steps: np.ndarray, pieces: np.ndarray, joined: np.ndarray):
        self.steps = pd.Index(steps)
        self.pieces = pieces
        self.joined = joined

    def words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into words. Return the words in order and the index of each word's source text."""
        data, offsets = flat(pc.ascii_lower(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_column(data, boundaries).dictionary_encode(), parent_indices(
            np.searchsorted(boundaries, offsets)
        )

    def of(self, words: pa.Array) -> "_Lattice":
        """Build the lattice for ``words``. A word of n bytes has n + 1 nodes and one edge per piece occurrence."""
        data, offsets = flat(words)
        word_idx = parent_indices(offsets).astype(np.int32)
        pos = np.arange(len(data), dtype=np.int32)
        node = np.zeros(len(data), np.int64)
        edges = []
        while len(pos) or not edges:
            node = self.steps.get_indexer(node * 256 + data[pos]) + 1
            pos = pos + 1
            matches = np.flatnonzero(self.pieces[node] >= 0)
            ends = pos[matches] + word_idx[matches]
            edges.append((ends - len(edges) - 1, ends, self.pieces[node[matches]]))
            active = np.flatnonzero((node > 0) & (pos < offsets[word_idx + 1]))
            word_idx = word_idx[active]
            pos = pos[active]
            node = node[active]
        return _Lattice(
            offsets + np.arange(len(offsets)), *map(np.concatenate, zip(*edges))
        )


class _Lattice:
    """A segmentation lattice with edges from ``start`` to ``end`` nodes, layered by start offset within the word.

    The nodes of word i begin at ``nodes[i]``. Edges in a layer have distinct end nodes, so each layer is vectorised.
    """

    def __init__(
        self, nodes: np.ndarray, start: np.ndarray, end: np.ndarray, piece: np.ndarray
    ):
        depth = concat_ranges(0, np.diff(nodes)).astype(
            np.min_scalar_type(np.diff(nodes).max(initial=0))
        )
        order = np.argsort(depth[start], kind="stable")
        self.nodes = nodes
        self.start = start[order]
        self.end = end[order]
        self.piece = piece[order]
        self.layers = runs(depth[self.start])

    def mirrored(self) -> "_Lattice":
        """Return the reversed lattice, used for the backward pass."""
        last = self.nodes[-1] - 1
        return _Lattice(
            last + 1 - self.nodes[::-1], last - self.end, last - self.start, self.piece
        )

    def forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log probability of all paths from the word start to each node, per column of ``log_probs``."""
        log_alpha = np.full((self.nodes[-1], log_probs.shape[1]), -np.inf)
        log_alpha[self.nodes[:-1]] = 0
        for first, stop in pairwise(self.layers.tolist()):
            end = self.end[first:stop]
            incoming = log_alpha.take(self.start[first:stop], 0)
            incoming += log_probs.take(self.piece[first:stop], 0)
            log_alpha[end] = np.logaddexp(
                log_alpha.take(end, 0), incoming, out=incoming
            )
        return log_alpha


def _predict(
    lang_batches: Iterable[LanguageBatch], builder: _LatticeBuilder, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    words, text_idx = builder.words(texts)
    lattice = builder.of(words.dictionary)
    word_ids = words.indices.to_numpy()
    best_lang = np.full(len(texts), UNDETERMINED, object)
    best_score = np.full(len(texts), -np.inf)
    normalizer = np.zeros(len(texts))
    for batch in lang_batches:
        word_log_probs = lattice.forward(batch.log_pieces)[lattice.nodes[1:] - 1]
        log_joint = np.stack(
            [
                np.bincount(text_idx, column[word_ids], len(texts))
                for column in word_log_probs.T
            ],
            axis=1,
        )
        log_joint = log_joint + np.log(batch.documents)
        score = log_joint.max(axis=1)
        lang = batch.names[log_joint.argmax(axis=1)]
        best_lang = np.where(
            (score > best_score) | (score == best_score) & (lang < best_lang),
            lang,
            best_lang,
        )
        # Online softmax: the normalizer sums over all languages so far, relative to the running maximum.
        prev_best = best_score
        best_score = np.maximum(best_score, score)
        normalizer = normalizer * np.exp(prev_best - best_score) + np.exp(
            log_joint - best_score[:, None]
        ).sum(axis=1)
    is_identified = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & (normalizer > 0)
    return pa.array(
        np.where(is_identified, best_lang, UNDETERMINED), pa.string()
    ), is_identified / np.maximum(normalizer, 1)


def _count_words(
    trie: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    builder = _LatticeBuilder(**trie.value)
    for batch in slice_batches(batches, _SLICE_BYTES):
        words, text_idx = builder.words(batch["text"])
        lang_first_row = pc.index_in(batch["lang"], batch["lang"]).to_numpy()
        word_lang_keys = (
            words.indices.to_numpy().astype(np.int64) * len(batch)
            + lang_first_row[text_idx]
        )
        word_lang_keys, counts = np.unique(word_lang_keys, return_counts=True)
        word_ids, rows = np.divmod(word_lang_keys, len(batch))
        word_batch = (
            batch.drop_columns("text")
            .take(rows)
            .append_column("word", words.dictionary.take(word_ids))
        )
        yield word_batch.append_column("times", pa.array(counts))


def _expected_piece_counts(
    trie: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute expected piece counts for each word bucket with the forward-backward algorithm (the E-step)."""
    builder = _LatticeBuilder(**trie.value)
    for batch in batches:
        for language, words, piece_counts in zip(
            batch["lang"], batch["words"], batch["uses"]
        ):
            lattice, log_probs = builder.of(
                words.values.field("word")
            ), _piece_log_probs(piece_counts, trie.value)
            log_alpha, log_beta = (
                graph.forward(log_probs[:, None])[:, 0]
                for graph in (lattice, lattice.mirrored())
            )
            log_weights = (
                np.log(words.values.field("times").to_numpy())
                - log_alpha[lattice.nodes[1:] - 1]
            )
            log_beta = log_beta[::-1] + log_weights[parent_indices(lattice.nodes)]
            edge_counts = np.exp(
                log_alpha[lattice.start]
                + log_probs[lattice.piece]
                + log_beta[lattice.end]
            )
            counts = np.bincount(lattice.piece, edge_counts)
            piece_ids = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(piece_ids)),
                    "piece": piece_ids,
                    "times": counts[piece_ids],
                }
            )


def _piece_log_probs(
    piece_counts: pa.ListScalar, trie: dict[str, np.ndarray]
) -> np.ndarray:
    """Return one language's piece log probabilities.

    Uniform smoothing gives an unseen piece the same penalty in every language.
    """
    vocab_size = int(trie["pieces"].max()) + 1
    if not piece_counts.is_valid:
        return np.full(vocab_size, -np.log(vocab_size))
    log_probs = np.full(vocab_size, np.log(_SMOOTHING_WEIGHT / vocab_size))
    counts = piece_counts.values.field("times").to_numpy()
    log_probs[piece_counts.values.field("piece")] = np.log(
        (1 - _SMOOTHING_WEIGHT) * counts / counts.sum() + _SMOOTHING_WEIGHT / vocab_size
    )
    return log_probs


def _build_trie(vocab_bytes: bytes) -> dict[str, np.ndarray]:
    """Build the vocabulary trie from the contents of a tiktoken file.

    Pieces containing A-Z are dropped because input is lowercased. All single bytes are added so that any text can be
    segmented.
    """
    decoded = (
        base64.b64decode(line.split()[0])
        for line in vocab_bytes.splitlines()
        if line.strip()
    )
    pieces = sorted(
        {piece for piece in decoded if piece and piece == piece.lower()}
        | {bytes([n]) for n in range(256)}
    )
    transitions = {}
    terminal_nodes = []
    joined = np.zeros(2**16, bool)
    for piece in pieces:
        node = 0
        for byte in piece:
            node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
        terminal_nodes.append(node)
    steps = np.array(list(transitions))
    node_to_piece = np.full(len(transitions) + 1, -1, np.int32)
    node_to_piece[terminal_nodes] = np.arange(len(pieces))
    non_root_steps = steps[steps >= 256]
    joined[steps[non_root_steps // 256 - 1] % 256 * 256 + non_root_steps % 256] = True
    return {"steps": steps, "pieces": node_to_piece, "joined": joined}
