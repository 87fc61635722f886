"""Reports on filers and funds: master data, name history and enriched filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    trim,
    when,
)

from filingforge.functions.text import normalize_nfkc
from filingforge.models.documents import latest_listings, cast_listings
from filingforge.models.masters import stage_companies, stage_funds
from filingforge.operators.lookup import lookup_join
from filingforge.operators.ordered import (
    lead_value,
    group_size,
    with_window_measures,
    position,
    lag_value,
)
from filingforge.session import materialize
from filingforge.sources.tables import read_table, read_tables

CORPORATE_NUMBER_PATTERN = r"^\d{13}\z"


def count_filers(companies: DataFrame) -> DataFrame:
    """Count filers and sum their capital by industry and listing status, with industry subtotals and a grand total."""
    agg_exprs = [
        count("*").alias("filer_count"),
        count_if("is_consolidated").alias("consolidated_count"),
        count("capital").alias("capital_count"),
        F.sum(col("capital").cast("decimal(38,0)")).alias("total_capital"),
    ]
    group_cols = ["industry", "listing_status"]
    level = (
        when(grouping("listing_status") == 0, "detail")
        .otherwise("industry")
        .alias("level")
    )
    by_industry = companies.groupingSets([group_cols, ["industry"]], *group_cols).agg(
        level, *agg_exprs
    )
    # Unlike an empty grouping set, a global aggregate returns a row even when the master table is empty.
    total = companies.agg(lit("total").alias("level"), *agg_exprs)
    return by_industry.unionByName(total, allowMissingColumns=True).select(
        "level", *group_cols, *total.columns[1:]
    )


def link_corporate_numbers(
    raw_documents: DataFrame, raw_companies: DataFrame
) -> DataFrame:
    """Return distinct (corporate number, filer code) pairs, flagging those that are not one-to-one as ambiguous."""
    key_cols = ["corporate_number", "filer_code"]
    listing_pairs = raw_documents.selectExpr(
        "jcn AS corporate_number", "filer_code", "doc_id", "false AS in_master"
    )
    master_pairs = raw_companies.selectExpr(
        *key_cols, "NULL AS doc_id", "true AS in_master"
    )
    links = (
        listing_pairs.unionByName(master_pairs)
        .filter(
            col("corporate_number").rlike(CORPORATE_NUMBER_PATTERN)
            & col("filer_code").isNotNull()
        )
        .groupBy(*key_cols)
        .agg(
            F.max("in_master").alias("in_master"),
            count_distinct("doc_id").alias("filing_count"),
        )
    )
    links = materialize(links)
    flagged = links
    for join_key, other_key in (key_cols, reversed(key_cols)):
        ambiguous_keys = (
            links.groupBy(join_key)
            .count()
            .filter("count > 1")
            .toDF(join_key, f"{join_key}_partners")
        )
        flagged = lookup_join(flagged, ambiguous_keys, join_key, spread=other_key)
    is_ambiguous = "coalesce(corporate_number_partners, filer_code_partners) IS NOT NULL AS is_ambiguous"
    return flagged.selectExpr(*links.columns, is_ambiguous)


def join_fund_managers(funds: DataFrame, companies: DataFrame) -> DataFrame:
    """Inner-join funds to the filer master, adding each manager's details and fund count."""
    manager_details = companies.select(
        "filer_code", "filer_name", "corporate_number", "listing_status", "capital"
    )
    fund_counts = funds.groupBy("filer_code").agg(
        count("*").alias("manager_fund_count")
    )
    fund_details = funds.select(
        "fund_code", "fund_name", "security_type", "filer_code", "issuer_name"
    )
    return lookup_join(
        fund_details,
        manager_details.join(fund_counts, "filer_code"),
        "filer_code",
        "inner",
        spread="fund_code",
    )


def build_filer_name_history(raw_documents: DataFrame) -> DataFrame:
    """Build a type 2 (SCD) name history with one row per run of a filer's consecutive filings under the same name.

    Names are NFKC-normalized and trimmed, so character width and surrounding spaces do not count as a change.
    """
    non_null_filings = latest_listings(
        raw_documents, ["filer_code", "filer_name", "submit_datetime"]
    ).dropna()
    normalized = materialize(
        non_null_filings.withColumn("filer_name", trim(normalize_nfkc("filer_name")))
    )
    filings = with_window_measures(
        normalized.filter("filer_name != ''"),
        ["filer_code"],
        ["submit_datetime", "doc_id"],
        filing_no=position(),
        filer_total=group_size(),
        previous_name=lag_value("filer_name"),
    )
    name_periods = with_window_measures(
        filings.filter("filer_name IS DISTINCT FROM previous_name"),
        ["filer_code"],
        ["filing_no"],
        spell_no=position(),
        valid_to=lead_value("submit_datetime"),
        next_filing_no=lead_value("filing_no"),
    )
    return name_periods.selectExpr(
        "filer_code",
        "spell_no",
        "filer_name",
        "submit_datetime AS valid_from",
        "valid_to",
        "coalesce(next_filing_no, filer_total + 1) - filing_no AS filing_count",
    )


def join_companies(listings: DataFrame, companies: DataFrame) -> DataFrame:
    """Inner-join listings to the filer master, adding industry, listing status and capital."""
    listing_details = listings.select("doc_id", "filer_code", "filer_name")
    company_details = companies.select(
        "filer_code", "industry", "listing_status", "capital"
    )
    return lookup_join(
        listing_details, company_details, "filer_code", "inner", spread="doc_id"
    )


def join_funds(listings: DataFrame, funds: DataFrame) -> DataFrame:
    """Inner-join listings to the fund master, adding fund name, security type and issuer."""
    listing_details = listings.select("doc_id", "fund_code", "submit_date")
    fund_details = funds.select(
        "fund_code", "fund_name", "security_type", "issuer_name"
    )
    return lookup_join(
        listing_details, fund_details, "fund_code", "inner", spread="doc_id"
    )


def company_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count filers and sum their capital by industry and listing status, with subtotals. Excludes funds."""
    return count_filers(stage_companies(read_table(spark, folder, "raw_companies")))


def corporate_number_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Map filers to the corporate numbers used by external registries, flagging ambiguous mappings."""
    return link_corporate_numbers(
        *read_tables(spark, folder, "raw_documents", "raw_companies")
    )


def fund_issuers(spark: SparkSession, folder: str) -> DataFrame:
    """Join each fund to its manager's record in the filer master."""
    raw_funds, raw_companies = read_tables(spark, folder, "raw_funds", "raw_companies")
    return join_fund_managers(stage_funds(raw_funds), stage_companies(raw_companies))


def filer_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild each filer's name history from its filings, since the master stores only the current name."""
    return build_filer_name_history(read_table(spark, folder, "raw_documents"))


def filings_with_company(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich listings with the filer's industry, listing status and capital."""
    raw_documents, raw_companies = read_tables(
        spark, folder, "raw_documents", "raw_companies"
    )
    return join_companies(cast_listings(raw_documents), stage_companies(raw_companies))


def filings_with_fund(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich fund listings with the fund's name, security type and issuer."""
    raw_documents, raw_funds = read_tables(spark, folder, "raw_documents", "raw_funds")
    return join_funds(cast_listings(raw_documents), stage_funds(raw_funds))
