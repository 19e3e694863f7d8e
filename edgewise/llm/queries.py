"""Named queries over a corpus directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``. Queries that can be
fully or partly expressed in SQL are followed by a constant with DuckDB reference SQL, which the tests compare against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, lower, lpad

from edgewise.llm.context_mixing import fit_context_mixer
from edgewise.llm.language import fit_language_profiles
from edgewise.llm.mixing import Mixture, cyclic_weights, plan_mixture
from edgewise.llm.pieces import Vocabulary, encode_documents
from edgewise.llm.quality import LineModel, fit_line_model
from edgewise.llm.simhash import near_duplicate_groups
from edgewise.llm.top_k import quantize, top_inner_products
from edgewise.llm.toxicity import ToxicityModel, fit_toxicity
from edgewise.llm.unigrams import unigram_scores
from edgewise.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from edgewise.sources.paths import StoragePath

TASK_BYTES = 1 << 20
TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning it for parallelism if it is moderately sized and has fewer files than cores."""
    path = f"{data_dir}/{table_name}.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    num_tasks = StoragePath(spark, path).size() // TASK_BYTES
    return (
        df.repartition(min(num_tasks, num_cores))
        if 1 < num_tasks < 16 * num_cores and len(df.inputFiles()) < num_cores
        else df
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns the row to ``fold``. Null ids belong to no fold."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model with 25% of documents held out. Non-toxic labels are only used to estimate the prior."""
    docs = read_corpus_table(spark, data_dir, "documents").filter(~in_fold(4, 2))
    labels = read_corpus_table(spark, data_dir, "labels").filter(~in_fold(4, 2))
    doc_labels = (
        labels.selectExpr("doc_id", "CAST(toxic AS int) AS toxic").dropna().distinct()
    )
    return fit_toxicity(
        docs,
        doc_labels.filter("toxic = 1"),
        prior=doc_labels.agg(avg("toxic")).first()[0] or 0.0,
    )


def train_line_model(spark: SparkSession, data_dir: str) -> LineModel:
    return fit_line_model(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )


def plan_standard_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture targeting the corpus word count, with round-robin source weights 1, 2, 3 and at most 3 epochs."""
    return plan_mixture(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    score = train_toxicity_model(spark, data_dir).score("text").alias("score")
    scored = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(4, 2), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece ids with 10% BPE-dropout, along with a round-trip decoding check."""
    encoded = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), Vocabulary()
    )
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, either directly by a rule or through an alias."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


URL_RULE_MATCHES_SQL = """
WITH rules(host, path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
), parts AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, (
    SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM rules r
    WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
) AS rule
FROM parts p
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained with 25% of documents held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    prediction = fit_language_profiles(docs.filter(~in_fold(4, 2))).identify("text")
    return docs.select(
        "doc_id",
        in_fold(4, 2),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SHINGLE_WORDS,
        MAX_HAMMING_DISTANCE,
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words each document contributes to the standard mixture."""
    return plan_standard_mixture(
        read_corpus_table(spark, data_dir, "documents")
    ).report()


DOCUMENT_SIZES_SQL = r"""
SELECT doc_id, size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM (SELECT *, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents)
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under context-mixing and unigram models trained with 10% held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_docs = docs.filter(~in_fold(10, 0))
    scored = docs.select(
        "doc_id",
        in_fold(10, 0),
        "text",
        fit_context_mixer(train_docs).score("text").alias("coded"),
    )
    return unigram_scores(scored, train_docs).selectExpr(
        "* EXCEPT (coded)",
        "coded.log10_probability AS score",
        "coded.bits",
        "coded.bits_per_byte",
    )


# DuckDB has no CRC-32 function, so this query requires a ``folds`` view with doc_id and held_out columns.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 vectors by inner product, after integer quantization, for each id divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("embedding")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.v, c.v) AS BIGINT) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, content share and whether it passes the quality filter."""
    assessment = train_line_model(spark, data_dir).assess("text").alias("assessment")
    assessed = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", assessment
    )
    return assessed.select("doc_id", "assessment.*").drop("content_lines")
