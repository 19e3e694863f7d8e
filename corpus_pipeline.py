"""Convert raw documents to training tokens: quality and toxicity filters, near-deduplication, source mixing, encoding.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder. All but the last return rows of
``docs`` with their columns unchanged, regardless of column names. The two filters are trained on the folder's
``documents`` and ``labels`` and applied to ``docs``. Texts are never truncated, and empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from edgewise.llm import queries
from edgewise.llm.pieces import Vocabulary, encode_documents
from edgewise.llm.simhash import drop_near_duplicates
from edgewise.plans.scratch import allocate_scratch_folder, scratch_scope
from edgewise.session import build_session


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, too short, repetitive or mostly boilerplate texts. Duplicate texts get the same result."""
    return docs.filter(queries.train_line_model(spark, sf_dir).assess("text")["kept"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts at or above the toxicity threshold. Null and empty texts score lowest; duplicates score the same."""
    return docs.filter(
        queries.train_toxicity_model(spark, sf_dir).score("text")
        < queries.TOXICITY_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates. Null and empty texts form one group."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to match the target source mixture. Null counts as a source."""
    return queries.plan_standard_mixture(docs).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``piece_ids`` (null for null text), ``n_pieces`` and a ``lossless`` round-trip flag."""
    return encode_documents(docs, Vocabulary()).drop("text")


STAGES = [
    ("quality_rules", keep_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus folder's ``documents`` table.

    Each stage's output is materialized in the shared scratch folder, so losing an executor recomputes at most part
    of one stage. A stage's intermediate tables and its input are released as soon as its output is written.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        stage_folder = allocate_scratch_folder(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(str(stage_folder))
        if previous_folder is not None:
            previous_folder.remove()
        docs = spark.read.schema(result.schema).parquet(str(stage_folder))
        previous_folder = stage_folder
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder into a Parquet table of piece ids."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder to create")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
