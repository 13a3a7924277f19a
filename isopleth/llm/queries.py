"""Predefined reports over a directory with the ``documents``, ``benchmark``, ``pages`` and ``embeddings`` tables.

Each report applies one operator to a whole table and replaces large outputs, such as texts and token ids, with digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from isopleth.llm.contamination import find_contamination
from isopleth.llm.documents import assign_fold, repartition_if_small
from isopleth.llm.exact_copies import find_exact_duplicate_groups
from isopleth.llm.hard_negatives import mine_hard_negatives
from isopleth.llm.jaccard_join import jaccard_components
from isopleth.llm.kneser_ney import score_texts, train_ngram_model
from isopleth.llm.language import identify_language, train_language_model
from isopleth.llm.lexical_search import search_documents
from isopleth.llm.near_vectors import cosine_components
from isopleth.llm.packing import pack_documents
from isopleth.llm.repeated_spans import remove_repeated_spans
from isopleth.llm.secret_scan import (
    find_secrets,
    samples_from_corpus,
    train_randomness_model,
)
from isopleth.llm.token_files import read_token_files, write_token_files
from isopleth.llm.tokens import SharedTokenizer
from isopleth.llm.url_filter import classify_urls, build_rule_table
from isopleth.scratch import new_scratch_path
from isopleth.sources.tables import read_table

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# DuckDB SQL equivalents of ``exact_copy_report``, ``near_copy_report`` and ``contamination_report``.
EXACT_DUPLICATE_GROUPS_SQL = """
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM lowered WINDOW copies AS (PARTITION BY text)
"""
NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own) AS shingle
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
CONTAINED_ITEMS_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS owner, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM texts
), placed AS (
    SELECT is_item, id, owner, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT is_item, id, owner, concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own,
        if(width > 3, lead(word, 3) OVER own, NULL), if(width > 4, lead(word, 4) OVER own, NULL)) AS shingle
    FROM placed, range(3, 6) widths(width) WHERE NOT is_item OR width = 5
    WINDOW own AS (PARTITION BY owner, width ORDER BY place) QUALIFY place <= greatest(n_words - width + 1, 1)
), items AS (
    SELECT id AS item_id, owner, shingle, count(*) OVER (PARTITION BY owner) AS n_item_shingles
    FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, count(*) AS n_shared, n_item_shingles, count(*) / n_item_shingles AS containment
FROM shingles JOIN items USING (shingle) WHERE NOT is_item
GROUP BY shingles.owner, id, items.owner, item_id, n_item_shingles HAVING 5 * count(*) >= 4 * n_item_shingles
"""

# DuckDB SQL equivalents of ``search_report``, ``hard_negative_report`` and ``near_vector_report``.
BEST_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS owner FROM texts
), counted AS MATERIALIZED (
    SELECT is_item, id, owner, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY owner))::BIGINT AS n
    FROM (
        SELECT is_item, id, owner, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM numbered
    ) GROUP BY is_item, id, owner, term
), corpus AS (
    SELECT count(DISTINCT owner) AS n_docs, sum(tf)::BIGINT AS n_terms FROM counted WHERE NOT is_item
), impacts AS (
    SELECT id AS doc_id, owner, term,
        floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
            * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * n_docs) // n_terms))) AS impact
    FROM counted, corpus WHERE NOT is_item
)
SELECT item.id AS item_id, (row_number() OVER (PARTITION BY item.owner ORDER BY sum(impact) DESC, doc_id))::INT AS rank,
    doc_id, sum(impact)::BIGINT AS score
FROM counted item JOIN impacts USING (term) WHERE is_item
GROUP BY item.owner, item.id, impacts.owner, doc_id HAVING sum(impact) > 0 QUALIFY rank <= 10
"""
HARD_NEGATIVES_SQL = """
WITH points AS MATERIALIZED (
    SELECT vec_id, if(vec_id % 7 = 0, (label::BIGINT + 1) % 10, label) AS label,
        list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS point
    FROM embeddings WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS MATERIALIZED (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_same,
        list_inner_product(a.point, b.point)::BIGINT AS score
    FROM points a JOIN points b ON a.vec_id != b.vec_id WHERE a.vec_id % 100 = 0
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE is_same
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
    (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT is_same AND 100 * score BETWEEN 80 * positive_score AND 100 * positive_score QUALIFY rank <= 5
"""
NEAR_VECTOR_COMPONENTS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.vec_id != y.vec_id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.9
), reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reach JOIN links ON other = a
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document. The digest covers only the pattern-matched spans."""
    docs = _read_documents(spark, data_dir)
    findings = find_secrets(docs, train_randomness_model(samples_from_corpus(docs)))

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    pattern_spans = F.filter("spans", lambda span: span["kind"] != "random")
    return findings.select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans("random"),
    )


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard similarity threshold of 0.85."""
    return jaccard_components(
        _read_documents(spark, data_dir), width=4, threshold=0.85, count_links=False
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of five folds marked as held out and excluded from training."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", (assign_fold(5) == 0).alias("held_out")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs.drop("lang"), model).drop("text")


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences that each match the source mix, and report each piece's position."""
    pieces = pack_documents(
        _read_documents(spark, data_dir), SharedTokenizer(spark), window=1024
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least 80% of the item's 5-word shingles."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and the document to keep from it."""
    return find_exact_duplicate_groups(_read_documents(spark, data_dir))


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the bytes removed by dropping all repeated spans of at least 400 bytes, and the number of
    words in passages of at least 50 words that also appear in another document.
    """
    return remove_repeated_spans(
        _read_documents(spark, data_dir), length=400, passage_words=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(shared, 0L, (words, passage) -> words + passage.end - passage.start) AS n_shared_words",
        "size(shared) > 0 AS has_shared_passage",
    )


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed by ``URL_RULES``, falling back to its host's trust and distrust scores."""
    return classify_urls(
        repartition_if_small(read_table(spark, data_dir, "pages")),
        build_rule_table(spark, URL_RULES),
    )


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files, read them back and summarize the records."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, SharedTokenizer(spark)
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def perplexity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a trigram model, with one of seven folds marked as held out and excluded from training."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", (assign_fold(7) == 2).alias("held_out")
    )
    model = train_ngram_model(
        docs.filter("NOT held_out"), new_scratch_path(spark, "ngram-model"), order=3
    )
    return score_texts(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25 with k1 = 0.8 and b = 0.9."""
    items = read_table(spark, data_dir, "benchmark")
    return search_documents(
        _read_documents(spark, data_dir), items, count=10, k1=0.8, b=0.9
    )


def hard_negative_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five hard negatives for each of five positives of every 100th vector, after shifting every seventh label."""
    noisy_label = expr("if(vec_id % 7 = 0, (bigint(label) + 1) % 10, label)")
    relabelled = repartition_if_small(
        read_table(spark, data_dir, "embeddings")
    ).withColumn("label", noisy_label)
    return mine_hard_negatives(
        relabelled,
        col("vec_id") % 100 == 0,
        positives=5,
        negatives=5,
        window=(0.8, 1.0),
    )


def near_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings at a cosine similarity threshold of 0.9, and flag one to keep per cluster."""
    return cosine_components(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))
