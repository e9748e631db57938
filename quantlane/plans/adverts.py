"""Job-advert text jobs: cleaning, company resolution, salary bands, vocabulary, TF-IDF, the
sparse design matrix, and seeded splits, samples and folds.

Each job reads ``job_adverts`` from a data folder. Strings are filled with 'Missing'; a
document is the filled title, a space and the filled description.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlane.operators import text as X
from quantlane.operators.bins import assign_bins, fit_bins
from quantlane.operators.linkage import canonical_ids, similar_pairs
from quantlane.operators.ranking import global_rank
from quantlane.operators.sampling import random_split, stratified_folds, stratified_sample
from quantlane.session import cut_lineage, work_dir
from quantlane.sources.files import write_dense_csv
from quantlane.sources.tables import read_table

SEED = 42
FACTORS = ["ContractType", "ContractTime", "Category", "SourceName"]
CLEAN_COLUMNS = [
    "Id", "Title", "FullDescription", "ContractType", "ContractTime", "Company", "Category",
    "SourceName", "SalaryNormalized",
]


def clean(adverts: DataFrame) -> DataFrame:
    """Fill missing strings and add the normalised company name."""
    filled = X.fill_strings(adverts)
    return filled.withColumn("company_clean", X.normalize_names("Company"))


def documents(cleaned: DataFrame) -> DataFrame:
    return cleaned.select("Id", F.concat_ws(" ", "Title", "FullDescription").alias("text"))


def company_names(cleaned: DataFrame) -> DataFrame:
    """Distinct cleaned names numbered 1, 2, ... by the smallest advert Id carrying them."""
    first = cleaned.groupBy("company_clean").agg(F.min("Id").alias("first_id"))
    return global_rank(first, "first_id", out="id").select("id", F.col("company_clean").alias("name"))


def band_table(cleaned: DataFrame, n_bins: int = 10) -> DataFrame:
    return fit_bins(cleaned, "SalaryNormalized", n_bins)


def banded(cleaned: DataFrame, n_bins: int = 10) -> DataFrame:
    return assign_bins(cleaned, band_table(cleaned, n_bins), "SalaryNormalized")


def fit_vocabulary(docs: DataFrame, **prune) -> tuple[DataFrame, DataFrame, int]:
    """Counts per (Id, term), the pruned vocabulary and the number of documents."""
    counts = X.doc_term_counts(docs, "Id", "text")
    n_docs = docs.count()
    vocab = X.prune_vocabulary(X.vocabulary(counts, "Id"), n_docs, **prune)
    return counts, vocab, n_docs


def _adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_table(spark, data_dir, "job_adverts"))


# -- registered jobs -------------------------------------------------------------------------

def advert_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return _adverts(spark, data_dir).select(*CLEAN_COLUMNS, "company_clean")


def company_match_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.92) -> DataFrame:
    names = company_names(_adverts(spark, data_dir))
    return similar_pairs(names, threshold=threshold)


def resolve_companies(cleaned: DataFrame, threshold: float = 0.92) -> DataFrame:
    """The name-to-id map: number, cleaned name and company id."""
    names = company_names(cleaned).cache()
    return canonical_ids(names, similar_pairs(names, threshold=threshold)).select("id", "name", F.col("company_id").cast("bigint"))


def company_resolution(spark: SparkSession, data_dir: str, threshold: float = 0.92, folder: str | None = None) -> DataFrame:
    """Every advert with its company. The map is written as ``companies`` below ``folder``, which must be new."""
    cleaned, path = _adverts(spark, data_dir), f"{folder or work_dir(spark, 'adverts')}/companies"
    resolve_companies(cleaned, threshold).write.parquet(path)
    ids = spark.read.parquet(path).select(F.col("name").alias("company_clean"), "company_id")
    return cleaned.select("Id", "company_clean").join(ids, on="company_clean", how="left").select("Id", "company_clean", "company_id")


def salary_bands(spark: SparkSession, data_dir: str, n_bins: int = 10) -> DataFrame:
    """Each advert with its salary band label and ordinal level (1 = lowest salaries)."""
    return banded(_adverts(spark, data_dir), n_bins).select("Id", "SalaryNormalized", "band", "band_level")


def salary_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary quartiles for every category, place and contract kind, and for every grouping that leaves
    some of them out (null there). Equal salaries are counted before the groupings multiply the rows."""
    adverts = read_table(spark, data_dir, "job_adverts", ["Category", "LocationNormalized", "ContractTime", "SalaryNormalized"])
    kinds = [
        F.col("Category").alias("category"), F.col("LocationNormalized").alias("location"),
        F.coalesce("ContractTime", F.lit("Missing")).alias("contract_time"),
    ]
    counted = adverts.groupBy(*kinds, "SalaryNormalized").agg(F.count(F.lit(1)).alias("adverts"))
    quartiles = F.percentile("SalaryNormalized", [0.25, 0.5, 0.75], F.col("adverts")).alias("q")
    found = counted.cube("category", "location", "contract_time").agg(F.sum("adverts").alias("n"), quartiles)
    names = ["salary_low", "salary_median", "salary_high"]
    return found.select("category", "location", "contract_time", "n", *[F.get("q", F.lit(i)).alias(c) for i, c in enumerate(names)])


def advert_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vocab, _ = fit_vocabulary(documents(_adverts(spark, data_dir)))
    return vocab.select("term", "term_count", "doc_count")


def advert_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, vocab, n_docs = fit_vocabulary(documents(_adverts(spark, data_dir)))
    return X.tfidf(counts, vocab, n_docs, "Id").select("Id", "term", "value")


def design_triples(cleaned: DataFrame) -> DataFrame:
    counts, vocab, n_docs = fit_vocabulary(documents(cleaned))
    text = X.tfidf(counts, vocab, n_docs, "Id").select("Id", F.col("term").alias("feature"), "value")
    dummies = X.one_hot(cleaned, "Id", FACTORS)
    return dummies.unionByName(text).filter(F.col("value") != 0)


def advert_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return design_triples(_adverts(spark, data_dir))


def advert_split(spark: SparkSession, data_dir: str, seed: int = SEED, share: float = 0.6) -> DataFrame:
    ads = read_table(spark, data_dir, "job_adverts", ["Id"])
    return random_split(ads, "Id", share=share, seed=seed).select("Id", "set")


def stratified_sample_job(spark: SparkSession, data_dir: str, seed: int = SEED, share: float = 0.05) -> DataFrame:
    b = banded(_adverts(spark, data_dir)).select("Id", "band")
    return stratified_sample(b, "Id", "band", share=share, seed=seed).select("Id", "band")


def stratified_folds_job(spark: SparkSession, data_dir: str, seed: int = SEED, k: int = 5) -> DataFrame:
    b = banded(_adverts(spark, data_dir)).select("Id", "band")
    return stratified_folds(b, "Id", "band", k=k, seed=seed).select("Id", "fold")


def dense_rows(triples: DataFrame, ids: DataFrame) -> DataFrame:
    """Dense (Id, feature, value) for the given ids over every feature name (0.0 where absent).

    The feature list is bounded by the vocabulary cap plus the factor levels; it is gathered into
    one array row and expanded per id.
    """
    names = triples.select("feature").distinct().agg(F.array_sort(F.collect_list("feature")).alias("features"))
    grid = ids.join(F.broadcast(names), how="cross").select("Id", F.explode("features").alias("feature"))
    return grid.join(triples, on=["Id", "feature"], how="left").select(
        "Id", "feature", F.coalesce(F.col("value"), F.lit(0.0)).alias("value")
    )


def dense_matrix_extract(spark: SparkSession, data_dir: str, n_rows: int = 100, folder: str | None = None) -> DataFrame:
    """The first ``n_rows`` adverts by Id as a dense table of every design-matrix feature.

    It is also written as a headed CSV with a column for each feature, as ``matrix`` below ``folder``,
    which must be new.
    """
    cleaned = _adverts(spark, data_dir)
    ids = cleaned.select("Id").orderBy("Id").limit(n_rows)
    dense = cut_lineage(dense_rows(design_triples(cleaned), ids))
    write_dense_csv(dense, f"{folder or work_dir(spark, 'adverts')}/matrix", "Id", "feature", "value")
    return dense
