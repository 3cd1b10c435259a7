"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages except the last filter rows and preserve the input schema, regardless of column
names. No stage truncates text, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith import build_session, llm
from fondsmith.llm import queries
from fondsmith.llm.frames import unique_column_name
from fondsmith.sources.output import OutputDir, open_run


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is ambiguous between two languages.

    The language model is trained on the documents' `lang` column. Duplicate rows and rows with
    a null `lang` or id are classified by their text like any other row.
    """
    language_col = unique_column_name(docs, "language")
    classified = llm.identify_languages(
        docs, queries.train_language_model(docs), output_col=language_col
    )
    return classified.filter(~F.col(language_col).rejected).drop(language_col)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a compression-based classifier trained on `labels`.

    The score depends only on the text, so duplicate rows get the same result. Scores equal to
    the threshold are kept, as are null and empty texts, which give no evidence of low quality.
    """
    score_col = unique_column_name(docs, "score")
    scored = llm.score_quality(
        docs, queries.train_quality_model(docs, sf_dir), output_col=score_col
    )
    return scored.filter(F.col(score_col) >= queries.QUALITY_THRESHOLD).drop(score_col)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id.

    Null text is treated as empty, and null ids sort last.
    """
    return llm.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a single row, the one with the lowest id, from each cluster of near-duplicates.

    Documents are linked when they share 80% of their five-word shingles. Rows with no words or
    a null id are never linked and are always kept.
    """
    return llm.drop_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token sequences and return each piece's ids and position.

    Null or empty text becomes a single end token. Null and duplicate ids pass through unchanged.
    """
    vocabulary = llm.Vocabulary.load(queries.TRAINING_VOCABULARY)
    return queries.explode_pieces(llm.pack_documents(docs, vocabulary))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: OutputDir = None) -> DataFrame:
    """Run the stages on `documents`, writing each result as Parquet for the next stage to read.

    Rerunning with the same `output_dir` resumes after the last completed stage.
    """
    _, output = open_run("corpus_pipeline", spark, sf_dir, output_dir)
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.write(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="folder with `documents` and `labels`"
    )
    parser.add_argument(
        "--output", required=True, help="folder for one table per stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.input, arguments.output)
