"""Test element mapping suggestions and filer entity resolution. All names, addresses and numbers are synthetic."""

from itertools import combinations
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, crc32, create_map, lit, pmod, when

from filingforge.learning import duplicate_filers
from filingforge.learning.duplicate_filers import link_filers, match_duplicate_filers
from filingforge.learning.element_mappings import (
    suggest_element_mappings,
    suggest_metrics,
)
from filingforge.metrics import METRIC_BY_ELEMENT, SUMMARY_SUFFIX
from filingforge.session import materialize
from filingforge.sources.tables import read_table, read_tables
from tests.support.brute_force import group_records
from tests.support.builders import YEARS, make_fact, frame, make_listing, summary
from tests.support.compare import (
    assert_same_rows,
    read_records,
    collect_records,
    collect_rows,
)


def get_entity_clusters(matches):
    return {
        frozenset(row["filer_code"] for row in rows)
        for rows in group_records(collect_records(matches), "body_code").values()
    }


def test_maps_statement_line_items_and_industry_revenue(spark, large_sample):
    suggested = dict(
        collect_rows(
            suggest_element_mappings(spark, large_sample).select("element_id", "metric")
        )
    )
    expected = {
        "jppfs_cor:Assets": "total_assets",
        "jppfs_cor:CashAndDeposits": "cash_and_equivalents",
        "jpigp_cor:NetSalesIFRS": "net_sales",
        summary("LendingRevenue"): "net_sales",
        summary("StaffHeadcount"): None,
        "jppfs_cor:Liabilities": None,
        "jppfs_cor:CostOfSales": None,
    }
    assert {element: suggested.get(element) for element in expected} == expected
    assert not suggested.keys() & METRIC_BY_ELEMENT.keys()


def test_recovers_mappings_for_obfuscated_element_ids(spark, sample):
    is_masked = col("element_id").isin(*METRIC_BY_ELEMENT) & (
        pmod(F.hash("doc_id"), lit(3)) == 0
    )
    masked_id = concat(
        lit("own:"), crc32(col("element_id").cast("binary")), lit(SUMMARY_SUFFIX)
    )
    facts = read_table(spark, sample, "raw_financial_facts")
    ground_truth = dict(
        collect_rows(
            facts.filter(is_masked)
            .select(masked_id.alias("own"), "element_id")
            .distinct()
        )
    )

    masked_facts = facts.withColumn(
        "element_id", when(is_masked, masked_id).otherwise(col("element_id"))
    )
    suggested = dict(
        collect_rows(suggest_metrics(masked_facts).select("element_id", "metric"))
    )
    recovered = [
        suggested.get(name) == METRIC_BY_ELEMENT[element]
        for name, element in ground_truth.items()
    ]
    assert sum(recovered) >= 0.9 * len(recovered) > 0


def test_maps_company_elements_with_standard_equivalents_held_out(spark, large_sample):
    facts = read_table(spark, large_sample, "extra_facts")
    is_hard_negative = (
        "value_conflict > 0.5 AND greatest(label_similarity, name_similarity) > 0.5"
    )
    labelled = suggest_metrics(facts).filter(
        f"value_agreement > 0.5 OR ({is_hard_negative})"
    )
    held_out = materialize(
        labelled.filter("pmod(hash(substring_index(element_id, ':', 1)), 3) = 0")
    )
    ground_truth = dict(
        collect_rows(
            held_out.selectExpr(
                "element_id", "if(value_agreement > 0.5, best_candidate, NULL)"
            )
        )
    )

    equivalents = facts.join(held_out, "element_id").select("doc_id", "best_candidate")
    metric = create_map(
        *[lit(item) for pair in METRIC_BY_ELEMENT.items() for item in pair]
    )[col("element_id")]
    remaining_facts = facts.withColumn("best_candidate", metric).join(
        equivalents, equivalents.columns, "left_anti"
    )
    suggested = collect_rows(
        suggest_metrics(remaining_facts.select(facts.columns)).select(
            "element_id", "metric"
        )
    )
    outcomes = [
        metric == ground_truth[element]
        for element, metric in suggested
        if metric and element in ground_truth
    ]
    assert (
        sum(outcomes) >= 0.9 * len(outcomes)
        and sum(outcomes) >= 0.85 * sum(map(bool, ground_truth.values())) > 0
    )


def test_synonyms_and_qualifiers_are_learned_from_other_companies(spark):
    reported = [
        ("Z", summary("TotalAssets"), "総資産", 5),
        ("Z", "Z:One", "商い総額", 7),
        ("Z", "Z:Two", "売上高目標", 9),
    ]
    for code in "ABCDEFGH":
        reported += [
            (code, summary("NetSales"), "売上高", 7),
            (code, f"{code}:One", "商い総額", 7),
        ]
        reported.append((code, f"{code}:Two", "売上高目標", 9))
    facts = [
        make_fact(doc_id, element, f"{year}Duration", str(value), item_name=label)
        for doc_id, element, label, value in reported
        for year in YEARS
    ]
    suggested = suggest_metrics(frame(spark, "raw_financial_facts", facts)).filter(
        "element_id LIKE 'Z:%'"
    )
    assert_same_rows(
        suggested.select("element_id", "metric"),
        [("Z:One", "net_sales"), ("Z:Two", None)],
    )


def test_suggestions_handle_edge_cases_and_empty_input(
    spark, as_if_large, awkward, empty
):
    suggestions = collect_records(suggest_element_mappings(spark, awkward))
    assert any(row["metric"] for row in suggestions)
    assert all(
        0 <= row["score"] <= 1 and bool(row["metric"]) == (row["score"] >= 0.5)
        for row in suggestions
    )
    elements = {
        row["element_id"] for row in read_records(awkward, "raw_financial_facts")
    }
    assert sorted(row["element_id"] for row in suggestions) == sorted(
        elements - {None} - METRIC_BY_ELEMENT.keys()
    )
    assert suggest_element_mappings(spark, empty).count() == 0


def test_values_outweigh_label_similarity(spark):
    facts = []
    for year, sales in [("CurrentYear", 900), ("Prior1Year", 800), ("Prior2Year", 700)]:
        reported = [
            ("A", summary("NetSales"), "ウリアゲ高", sales),
            ("A", "own:Beside", "別名", sales),
            ("A", "own:Target", "ウリアゲ高目標", sales + 50),
            ("A", "own:Nothing", "ウリアゲ高", 0),
            ("B", summary("TotalAssets"), "総資産", 5),
            ("B", "own:Instead", "ｳﾘあげ高", sales),
        ]
        for doc_id, element, label, value in reported:
            facts.append(
                make_fact(
                    doc_id, element, f"{year}Duration", str(value), item_name=label
                )
            )
    facts.append(
        make_fact("A", "own:NotesTextBlock", "FilingDateInstant", "文章", unit_id=None)
    )
    suggested = suggest_metrics(frame(spark, "raw_financial_facts", facts)).select(
        "element_id", "metric"
    )
    unmatched = [
        (f"own:{name}", None) for name in ("Target", "Nothing", "NotesTextBlock")
    ]
    assert_same_rows(
        suggested,
        [("own:Beside", "net_sales"), ("own:Instead", "net_sales"), *unmatched],
    )


def test_matches_extra_registrations_with_corporate_numbers_held_out(
    spark, large_sample
):
    master, extra, listings = read_tables(
        spark, large_sample, "raw_companies", "extra_companies", "raw_documents"
    )
    companies = master.union(extra)
    null_string = lit(None).cast("string")
    with_valid_number = companies.filter("corporate_number RLIKE '^[0-9]{13}$'")
    numbers = dict(
        collect_rows(with_valid_number.select("filer_code", "corporate_number"))
    )
    matches = link_filers(
        companies.withColumn("corporate_number", null_string),
        listings.withColumn("jcn", null_string),
    )
    predicted = {
        pair
        for cluster in get_entity_clusters(matches)
        for pair in combinations(sorted(cluster & numbers.keys()), 2)
    }
    expected = {
        (a, b) for a, b in combinations(sorted(numbers), 2) if numbers[a] == numbers[b]
    }
    assert len(predicted & expected) >= 0.95 * len(predicted) and len(
        predicted & expected
    ) >= 0.85 * len(expected)


def test_finds_duplicates_with_corporate_numbers_held_out(spark, large_sample):
    by_number = group_records(
        read_records(large_sample, "raw_companies"), "corporate_number"
    )
    expected = {
        frozenset(row["filer_code"] for row in rows)
        for key, rows in by_number.items()
        if key[0] and len(rows) > 1
    }
    companies, listings = read_tables(
        spark, large_sample, "raw_companies", "raw_documents"
    )
    null_string = lit(None).cast("string")
    matches = link_filers(
        companies.withColumn("corporate_number", null_string),
        listings.withColumn("jcn", null_string),
    )
    assert expected and get_entity_clusters(matches) == expected


def test_filer_matching_rules(spark):
    jcn1, jcn2, jcn3, jcn4, jcn5 = (f"{number:013}" for number in range(1, 6))
    master = [
        ("form1", "株式会社　山川ホールディングス", "東市１丁目２番３　本館", None),
        ("form2", "山川ＨＤ㈱", "東市1-2-3\n別館", None),
        ("typo1", "ミドリカワ精密工業株式会社", "西市5-6", None),
        ("typo2", "ミドリガワ精密工業株式会社", "西市５－６", None),
        ("neighbour", "アオヤマ商事株式会社", "西市5-6", None),
        ("renamed1", "旧名株式会社", "南市1-1", jcn1),
        ("renamed2", "新名株式会社", "北市9-9", None),
        ("twin1", "双子株式会社", "中市2-2", jcn2),
        ("twin2", "双子株式会社", "中市2-2", jcn3),
        ("twin3", "双子株式会社", "中市2-2", None),
        ("chain1", "アイウエオカキ株式会社", "下市3-3", jcn4),
        ("chain2", "アイウエオカン株式会社", "下市3-3", None),
        ("chain3", "ンイウエオカン株式会社", "下市3-3", jcn5),
        ("flat1", "Acme Trading Ltd", "Unit 1-2, 10 King Street, London", None),
        ("flat2", "Acme Trading Ltd", "Unit 1-2, 99 Queen Road, Sydney", None),
        ("postcode1", "北海物産株式会社", "〒100-0001 北市7-8-9", None),
        ("postcode2", "北海物産株式会社", "北市7丁目8番9号", None),
        ("short1", "高橋製作所", "上市4-4", None),
        ("short2", "髙橋製作所", "上市4-4", None),
        ("sister1", "さくら第一投資株式会社", "上市8-8", None),
        ("sister2", "さくら第二投資株式会社", "上市8-8", None),
        ("past1", "現在名株式会社", "古市6-1", None),
        ("past2", "昔話産業株式会社", "古市6-1", None),
        ("person1", "山田　太郎", None, None),
        ("person2", "山田　太郎", None, None),
        ("blank1", None, None, "n/a"),
        ("blank2", None, None, "n/a"),
    ]
    columns = ["filer_code", "filer_name", "address", "corporate_number"]
    listings = [
        make_listing("A", filer_code="renamed2", jcn=jcn1),
        make_listing("B", filer_code="form3", filer_name="㈱山川HD"),
    ]
    listings.append(make_listing("C", filer_code="past1", filer_name="昔話産業㈱"))
    companies = frame(
        spark, "raw_companies", [dict(zip(columns, row)) for row in master]
    )
    matches = link_filers(companies, frame(spark, "raw_documents", listings))
    cluster_sizes = {
        "form": 3,
        "typo": 2,
        "renamed": 2,
        "postcode": 2,
        "short": 2,
        "past": 2,
    }
    assert_same_rows(
        matches.select("filer_code", "body_code", "code_count", "needs_review"),
        [
            (f"{entity}{n + 1}", f"{entity}1", size, False)
            for entity, size in cluster_sizes.items()
            for n in range(size)
        ],
    )


def link_company_master(spark, master, **options):
    columns = ["filer_code", "filer_name", "address", "corporate_number", "capital"]
    companies = frame(
        spark, "raw_companies", [dict(zip(columns, row)) for row in master]
    )
    return link_filers(companies, frame(spark, "raw_documents", []), **options)


def test_finds_duplicates_despite_name_collisions(spark):
    jcn1, jcn2, jcn3, jcn4 = (f"{number:013}" for number in range(1, 5))
    master = [
        ("lookalike", "アイウ1株式会社", None, None),
        ("plain1", "アイウ株式会社", "東市1-2", None),
        ("plain2", "アイウ株式会社", None, None),
        ("bare", "山川物産", None, None),
        ("hidden1", "山川物産", "北市本町", None),
        ("hidden2", "山川物産", "海県北市本町", None),
        ("elsewhere", "大空商事株式会社", "南郡港村", jcn1),
        ("numbered1", "大空商事株式会社", "西市緑町", jcn2),
        ("numbered2", "大空商事株式会社", "西市緑町", None),
        ("rival1", "双子株式会社", "中市2-2", jcn3),
        ("rival2", "双子株式会社", "中市2-2", jcn4),
        ("undecided1", "双子株式会社", "中市2-2", None),
        ("undecided2", "双子株式会社", "中市2-2", None),
    ]
    expected = {
        frozenset({f"{entity}1", f"{entity}2"})
        for entity in ("plain", "hidden", "numbered", "undecided")
    }
    assert get_entity_clusters(link_company_master(spark, master)) == expected


def test_different_corporate_numbers_never_share_a_cluster(spark):
    jcn1, jcn2, jcn3, jcn4 = (f"{number:013}" for number in range(1, 5))
    master = [
        ("exact", "アイウエオ株式会社", "東市1-2", jcn1),
        ("entry", "アイウエオ株式会社", "東市1-2", None),
        ("similar", "アイウエン株式会社", "東市1-2", jcn2),
        ("left", "カキクケコサシ株式会社", "西市3-4", jcn3),
        ("left entry", "カキクケコサシ株式会社", "西市3-4", None),
        ("right entry", "カキクケコサン株式会社", "西市3-4", None),
        ("right", "ンキクケコサン株式会社", "西市3-4", jcn4),
    ]
    matches = link_company_master(spark, master)
    assert get_entity_clusters(matches) == {
        frozenset({"exact", "entry"}),
        frozenset({"left", "left entry", "right entry"}),
    }
    assert all(row["needs_review"] for row in collect_records(matches))


def test_same_name_pairs_are_scored_only_with_shared_evidence(spark, monkeypatch):
    pair_counts = []
    score_pairs = duplicate_filers._scored
    monkeypatch.setattr(
        duplicate_filers,
        "_scored",
        lambda pairs: pair_counts.append(pairs.count()) or score_pairs(pairs),
    )
    master = [
        (f"E{n:03}", "山田　太郎", f"東市{n}-1", None, str(n)) for n in range(400)
    ]
    master += [
        ("moved", "山田　太郎", "西郡7-7", None, "1"),
        ("unplaced", "山田　太郎", None, None, "2"),
    ]
    assert get_entity_clusters(link_company_master(spark, master)) == {
        frozenset({"E001", "moved"}),
        frozenset({"E002", "unplaced"}),
    }
    assert pair_counts == [1 + 401]


def test_filers_with_common_name_are_compared_across_blocks(spark, as_if_large):
    towns = [chr(ord("亜") + number) * 4 for number in range(12)]
    templates = {"plain": "{}", "copy": "{}", "long": "海県{}"}
    master = [
        (town + variant, "山田　太郎", template.format(town), None)
        for town in towns
        for variant, template in templates.items()
    ]
    expected = {frozenset(town + variant for variant in templates) for town in towns}
    assert (
        get_entity_clusters(link_company_master(spark, master, block_size=5))
        == expected
    )


def test_same_name_filers_are_blocked_by_street_when_house_number_is_shared_or_missing(
    spark, monkeypatch
):
    pair_counts = []
    score_pairs = duplicate_filers._scored
    monkeypatch.setattr(
        duplicate_filers,
        "_scored",
        lambda pairs: pair_counts.append(pairs.count()) or score_pairs(pairs),
    )
    towns = [
        "".join(chr(ord("亜") + 12 * number + offset) for offset in range(12))
        for number in range(500)
    ]
    master = [
        (f"E{n:03}", "山田　太郎", f"海県{town}{'1' * (n % 2)}", None, str(n))
        for n, town in enumerate(towns)
    ]
    master += [
        ("short", "山田　太郎", towns[0], None, None),
        ("moved", "山田　太郎", "西郡1", None, "1"),
    ]
    assert get_entity_clusters(link_company_master(spark, master)) == {
        frozenset({"E000", "short"}),
        frozenset({"E001", "moved"}),
    }
    assert pair_counts == [2]


def test_edge_count_is_linear_in_cluster_size(spark, monkeypatch):
    edge_counts = []
    build_clusters = duplicate_filers._bodies
    monkeypatch.setattr(
        duplicate_filers,
        "_bodies",
        lambda matches: edge_counts.append(matches.count()) or build_clusters(matches),
    )
    master = [
        (f"E{n:03}", "山川物産株式会社", "東市1-2", None, str(n)) for n in range(150)
    ]
    assert get_entity_clusters(link_company_master(spark, master)) == {
        frozenset(code for code, *_ in master)
    }
    assert edge_counts[0] <= 8 * len(master)


def test_blocking_and_edge_pruning_match_all_pairs_comparison(spark, monkeypatch):
    choice = Random(7).choice
    towns = [
        "".join(choice("東西南北上中下本新古山川") for _ in range(choice([2, 5, 8])))
        for _ in range(40)
    ]
    master = [
        (
            f"E{n:03}",
            choice(["山川物産", "山川物産", "山河物産", "川山物産"]),
            choice(
                [
                    None,
                    *[
                        choice(["", "海県"])
                        + choice(towns)
                        + choice(["", "", "1", "2-3"])
                    ]
                    * 9,
                ]
            ),
            choice([f"{choice([1, 2, 3]):013}", *[None] * 9]),
            choice([None, str(choice(range(60)))]),
        )
        for n in range(120)
    ]
    actual = collect_rows(link_company_master(spark, master, block_size=8))

    def generate_all_pairs(profiles, *_):
        pairs = profiles.selectExpr("struct(*) AS ours").crossJoin(
            profiles.selectExpr("struct(*) AS theirs")
        )
        no_number_conflict = (
            "(ours.corporate_number != theirs.corporate_number) IS NOT TRUE"
        )
        return pairs.filter(
            f"ours.profile <= theirs.profile AND arrays_overlap(ours.keys, theirs.keys) AND {no_number_conflict}"
        )

    monkeypatch.setattr(duplicate_filers, "_candidates", generate_all_pairs)
    monkeypatch.setattr(duplicate_filers, "_thinned", lambda edges: edges)
    expected = link_company_master(spark, master)
    assert len(get_entity_clusters(expected)) > 5
    assert_same_rows(expected, actual)


def test_empty_input_returns_no_duplicates(spark, empty):
    assert match_duplicate_filers(spark, empty).count() == 0
