"""Build a training mix from raw documents: language ID, exact and near deduplication, decontamination and mixing.

Every stage takes a session, the previous stage's output and the corpus directory. It returns the
retained documents with their columns unchanged; the last stage adds ``copy``. Null texts are treated
as empty, other null or extra columns are passed through, and empty input yields empty output.
Texts are never split across rows, whatever their length; a task needs up to 40x a text's size in memory.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.llm.corpus import stored
from starcast.llm.decontamination import drop_contaminated
from starcast.llm.exact_dedup import drop_exact_duplicates
from starcast.llm.language_id import fit_language_model, filter_by_language
from starcast.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from starcast.llm.near_dedup import drop_near_duplicates
from starcast.llm.queries import SOURCE_WEIGHTS
from starcast.llm.tables import read_corpus_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the documents' own labels and drop texts that clearly match no known language.

    Texts with no letters are dropped. A missing label alone does not drop a document, but if none is
    labelled there are no known languages and all are dropped. Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, fit_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest id. Rows with a null id are all kept."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Rows with a null id are kept. Duplicate rows count as one document, so they are kept or dropped together.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the corpus's benchmark table, even with numbers or names changed."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample so that the sources' word counts follow the cyclic weights 5, 2, 1 and the total is preserved.

    Each document is sampled up to three times. Duplicate rows are sampled independently and share one copy sequence.
    """
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir)).frame
    return docs
