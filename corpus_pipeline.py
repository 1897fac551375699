"""Cleaning a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one
before it kept. Results are written as Parquet in between, so a lost executor
costs one stage's tasks at most.
"""

from pyspark.sql import DataFrame, SparkSession

from vigil.llm.decontamination import drop_contaminated
from vigil.llm.ngram_join import keep_one_per_group
from vigil.llm.packing import pack_kept
from vigil.llm.secrets import mask_document_secrets
from vigil.llm.toxicity import drop_toxic
from vigil.session import fresh_dir

STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep one of each near-duplicate group", keep_one_per_group),
    ("drop documents with benchmark items", drop_contaminated),
    ("mask secrets", mask_document_secrets),
    ("pack into training windows", pack_kept),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    folder = fresh_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
