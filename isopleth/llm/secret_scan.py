"""Detect credentials in text with regex patterns and a randomness score, using only Spark SQL functions.

Two first-order character Markov models are trained on labelled strings: one on random strings and one on ordinary
identifiers. A long run of identifier characters is reported if its log-likelihood ratio favours the random model.
"""

import logging
import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from isopleth.functions import array_literal
from isopleth.llm.documents import sample_text_chunks, text_bytes, select_texts

logger = logging.getLogger(__name__)

# Span kinds, in tie-break order for spans with the same start. The last kind is scored by the randomness model.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
    "random": "[A-Za-z0-9+/_-]{16,}",
}
MIN_ASSIGNED_VALUE_LENGTH = 8

# The model alphabet, grouped into character classes that are used to smooth unseen bigrams.
_CHAR_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_CLASS_WEIGHT = 0.5
_BIGRAM_PATTERN = "(?=([A-Za-z0-9+/_-]{2}))"
# Abbreviations and sizes that are common in identifiers but rare in prose.
_JARGON = (
    "128 256 512 1024 aes amd64 api arm64 base64 cfg cpu csv db dns gpu html http http2 i18n id int32 ipv6 jdk17 json "
    "lib md5 oauth2 pdf py3 rsa s3 sdk sha256 sql src ssl tcp tmp url utf8 v1 v2 win32 x64 xml"
)


@dataclass(frozen=True)
class RandomnessModel:
    """The log2 likelihood ratio of each character transition in random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    def bits_per_step(self, value: Column) -> Column:
        """Return the mean log-likelihood ratio per transition, or 0 if there are none. Positive means random."""
        ratios = array_literal(self.log_ratios, "double")
        alphabet = lit(_ALPHABET)

        def add_log_ratio(acc: Column, bigram: Column) -> Column:
            first, second = (
                position(substring(bigram, pos, 1), alphabet) - 1 for pos in (1, 2)
            )
            return acc + ratios[first * len(_ALPHABET) + second]

        return aggregate(_extract_bigrams(value), lit(0.0), add_log_ratio) / greatest(
            length(value) - 1, lit(1)
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train a model on rows of ``value`` and ``is_random``. Only bigram counts are collected to the driver.

    Rows with a null are skipped. If either class has no samples, logs a warning and returns a model that scores every
    string as 0.
    """
    bigrams = samples.filter("is_random IS NOT NULL").select(
        "is_random", explode(_extract_bigrams(col("value"))).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][bigram] = count
    if not (counts[True] and counts[False]):
        logger.warning(
            "The randomness model is untrained for lack of samples. Only patterns will find secrets."
        )
        return RandomnessModel((0.0,) * len(_ALPHABET) ** 2)
    probs = zip(_transition_probs(counts[True]), _transition_probs(counts[False]))
    return RandomnessModel(
        tuple(
            round(math.log2(p_random / p_identifier), 3)
            for p_random, p_identifier in probs
        )
    )


def samples_from_corpus(docs: DataFrame, sample_bytes: int = 2**20) -> DataFrame:
    """Generate labelled samples from an unlabelled corpus, using about ``sample_bytes`` of hash-sampled text chunks.

    Each three-word phrase yields an identifier in a common naming style, sometimes with jargon, numbers or a date.
    The phrase's hash yields a random string in a common key encoding.
    """
    chunks = sample_text_chunks(
        select_texts(docs), sample_bytes / max(text_bytes(docs), 1)
    )
    phrases = chunks.select(
        explode(regexp_extract_all("text", lit(r"\b[a-z]+ [a-z]+ [a-z]+"), 0)).alias(
            "phrase"
        )
    )
    hashed = phrases.selectExpr(
        "phrase",
        "crc32(phrase) AS draw",
        "sha2(phrase, 256) AS hex",
        "split(phrase, ' ') AS word",
        f"transform(array(1, 2), n -> split('{_JARGON}', ' ')[pmod(hash(phrase, n), {len(_JARGON.split())})]) AS term",
        "string(date_add(DATE '2000-01-01', pmod(hash(phrase), 12000))) AS day",
    )
    identifier_expr = """elt(CAST(draw % 13 + 1 AS int),
        replace(phrase, ' '), replace(initcap(phrase), ' '), replace(phrase, ' ', '_'), replace(phrase, ' ', '/'),
        replace(initcap(phrase), ' ', '-'), upper(replace(phrase, ' ', '_')), upper(replace(phrase, ' ')),
        replace(phrase, ' ', '-') || '-' || draw div 13,
        concat_ws('-', word[0] || draw % 100, term[0], word[1]) || '_' || term[1],
        upper(concat_ws('_', term[0], word[0], term[1], word[1])),
        word[0] || upper(term[0]) || initcap(word[1]) || initcap(term[1]),
        concat_ws('/', term[0], word[0], term[1], word[1]),
        concat_ws('_', word[0], day, term[0]))"""
    random_expr = """elt(CAST(draw % 6 + 1 AS int),
        hex, upper(hex), base64(unhex(hex)), translate(base64(unhex(hex)), '+/', '-_'),
        upper(base64(unhex(hex))), lower(base64(unhex(hex))))"""
    return hashed.selectExpr(
        f"stack(2, {identifier_expr}, false, {random_expr}, true) AS (value, is_random)"
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_bits: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (a list of ``kind``, ``start`` and ``end``) for every row, without a shuffle.

    Offsets are zero-based code points, and ``end`` is exclusive. Each kind in ``PATTERNS`` is matched independently,
    leftmost first and without overlaps, and a span covers the whole match. An ``assign`` match is reported if its value
    has at least 8 characters. A ``random`` match is reported if it contains a letter and the model scores it at least
    ``min_bits`` per transition. Spans are sorted by start and then by kind.

    Texts are never truncated, and null or empty text has no spans. Rows are scanned independently, including those
    with a null or duplicate id. Other columns are ignored, and empty input returns no rows.
    """
    validators = {
        "assign": lambda match: length(regexp_extract(match, PATTERNS["assign"], 2))
        >= MIN_ASSIGNED_VALUE_LENGTH,
        "random": lambda match: match.rlike("[A-Za-z]")
        & (model.bits_per_step(match) >= min_bits),
    }

    def evaluate_matches(kind: str) -> Column:
        is_valid = validators.get(kind, lambda match: lit(True))
        matches = regexp_extract_all("text", lit(PATTERNS[kind]), 0)
        return transform(
            matches,
            lambda match: struct(
                length(match).alias("size"), is_valid(match).alias("counts")
            ),
        )

    matched = select_texts(docs).withColumns(
        {kind: evaluate_matches(kind) for kind in PATTERNS}
    )
    sorted_spans = sort_array(
        concat(*(_match_spans(kind, rank) for rank, kind in enumerate(PATTERNS)))
    )
    spans = transform(
        sorted_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return matched.select("doc_id", spans.alias("spans"))


def _match_spans(kind: str, rank: int) -> Column:
    """Build the spans of valid matches by summing match and gap lengths, as SQL regex extraction returns no offsets."""
    matches = col(kind)
    gaps = F.slice(split("text", PATTERNS[kind]), 1, F.size(matches))
    ends = _prefix_sums(
        zip_with(gaps, matches, lambda gap, match: length(gap) + match["size"]),
        F.size(matches),
    )

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - match["size"],
            "rank": lit(rank),
            "kind": lit(kind),
            "end": end,
        }
        return when(
            match["counts"],
            struct(*(value.alias(name) for name, value in fields.items())),
        )

    spans = array_compact(zip_with(matches, ends, build_span))
    return when(array_contains(matches["counts"], True), spans).otherwise(array())


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute prefix sums by doubling the stride, since appending to an array item by item takes quadratic time."""

    def add_stride(sums: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    return aggregate(
        sequence(lit(0), ceil(log2(greatest(size, lit(1))))), values, add_stride
    )


def _extract_bigrams(value: Column) -> Column:
    return regexp_extract_all(value, lit(_BIGRAM_PATTERN), 1)


def _transition_probs(counts: Counter) -> list[float]:
    """Return P(second | first) for every bigram, interpolating character-level and class-level estimates."""
    probs = []
    for from_class in _CHAR_CLASSES:
        class_counts = [
            1 + sum(counts[a + b] for a in from_class for b in to_class)
            for to_class in _CHAR_CLASSES
        ]
        class_probs = [
            count / sum(class_counts) / len(to_class)
            for count, to_class in zip(class_counts, _CHAR_CLASSES)
            for _ in to_class
        ]
        for first in from_class:
            total = 1 + sum(counts[first + second] for second in _ALPHABET)
            probs += [
                _CLASS_WEIGHT * class_prob
                + (1 - _CLASS_WEIGHT) * (counts[first + second] + class_prob) / total
                for second, class_prob in zip(_ALPHABET, class_probs)
            ]
    return probs
