"""Generate small edge-case tables with nulls, ties, duplicates, cycles, skewed keys and corrupt files.

All data is synthetic, including the corrupted text and archives. Values are sampled from short lists
so that ties and collisions are common.
"""

from datetime import date, timedelta
from random import Random

from filingforge.metrics import METRIC_BY_ELEMENT
from filingforge.schemas import COMPANY_CELLS, FUND_CELLS
from tests.support.builders import (
    NOON,
    make_archive,
    make_code_list,
    make_fact,
    make_facts_zip,
    make_listing,
    make_page_body,
    make_response,
    summary,
)

FILERS = [f"E{number}" for number in range(1, 13)]
DAYS = [
    date(2025, 6, 30) - timedelta(days=days_ago)
    for days_ago in (0, 2, 3, 6, 7, 30, 400, 401)
]
NUMBERS = [
    "1",
    "5",
    "5.0",
    " 7 ",
    "-3",
    "0",
    "100",
    "500",
    "1e3",
    "250000",
    ".5",
    "1.00005",
    "9" * 34,
    "9" * 35,
    "1,234",
    "－",
    "△1",
    "１２",
    "NaN",
    "",
    None,
]
VALID_NUMBERS = ["20", "30", "40", "60", "90", "2000"]
SENTENCES = [
    "為替が動く",
    "訴訟 と\n為替",
    "ＥＳＧを重視",
    "esgesg",
    "　",
    "変化はない",
]
YEARS = [
    "CurrentYear",
    "CurrentYear",
    "Prior1Year",
    "Prior2Year",
    "Prior3Year",
    "Prior4Year",
    "Prior5Year",
]
MEMBERS = [
    "",
    "",
    "",
    "_NonConsolidatedMember",
    "_AMember",
    "_BMember",
    "_NonConsolidatedMember_AMember",
    "_",
]
STATEMENT_LINES = [
    "NetSales",
    "NetSales",
    "NetSales",
    "Assets",
    "Liabilities",
    "NetAssets",
    "NetAssets",
    "Other",
]


def _get_listing_choices(doc_ids: list[str]) -> dict[str, list]:
    flags = ["1", "1", "1", "0", " 1", None]
    return {
        "seq_number": ["1", "2", " 3", "2.5", "#4", None],
        "filer_code": ["E1"] * 6 + FILERS + ["E99", None],
        "sec_code": ["A0010", "A0020", "A0030", None],
        "jcn": ["0000000000001", "0000000000002", "123", "0000000000003\n", None, None],
        "filer_name": ["山ＨＤ", "山HD ", "　山HD", "川ﾃｯｸ", "Reit", " ", None],
        "fund_code": [None] * 10 + ["G1", "G1", "G2", "G3", "G9"],
        "doc_type_code": ["120"] * 12
        + ["130", "350"] * 4
        + ["140", "180", "240", "250", "260", "270", "290", "9", None],
        "period_start": [
            "2024-04-01",
            "2024/4/1",
            "2024-04/01",
            "2024-04-01T25:00",
            None,
        ],
        "period_end": [f"{year}-03-31" for year in range(2019, 2026)]
        + ["2024/12/31 00:00", "2023-02-30", None],
        "submit_datetime": [
            f"2025-6-{day} {hour}:00" for day in (24, 27) for hour in (9, 15)
        ]
        + ["2024-05-26  10:30", " 2023-01-05 09:00 ", "2025-06-27 09:00:00", None],
        "doc_description": ["Yearly", "ＲＥＩＴ報告", "テック", None],
        "issuer_code": ["E1"] * 6 + FILERS + ["E77", None],
        "subject_code": FILERS[:3] + ["E77", None],
        "subsidiary_code": [None] * 60 + FILERS + ["E2, E3,,E3 ", " ,", "E77"],
        "current_report_reason": ["a", "a, b", "b,a,a", " , ", "ｃ，d", None],
        "parent_doc_id": [None] * len(doc_ids)
        + doc_ids
        + doc_ids[:10] * 20
        + ["gone"] * 20,
        "ope_datetime": [None, "2025-06-28 10:00", "2025-06-28 24:00"],
        "withdrawal_status": ["0"] * 30 + ["1", "2", None],
        "disclosure_status": ["0"] * 20 + ["1", None],
        "legal_status": ["1", "2", None],
        "fetch_date": DAYS[1:],
        **{
            name: flags
            for name in (
                "xbrl_flag",
                "pdf_flag",
                "attach_doc_flag",
                "english_doc_flag",
                "csv_flag",
            )
        },
    }


def _generate_listings(rng: Random, doc_ids: list[str]) -> list[dict]:
    choices, rows = _get_listing_choices(doc_ids), []
    for doc_id in doc_ids:
        row = {
            "doc_id": doc_id,
            **{name: rng.choice(values) for name, values in choices.items()},
        }
        rows.append(row)
        for _ in range(rng.choice([0, 0, 1, 2])):
            rows.append(
                row
                | {
                    name: rng.choice(choices[name])
                    for name in rng.sample(list(choices), 3)
                }
            )
    return rows + [rows[0]] * 30


def _generate_facts(rng: Random, doc_id: str, count: int) -> list[dict]:
    key_metrics = [
        summary(name)
        for name in (
            "NetSales",
            "NetSales",
            "TotalAssets",
            "NetAssets",
            "NetIncomeLoss",
        )
    ]
    near_misses = [
        summary(""),
        summary("Staff"),
        "jpcrpXcor:NetSalesSummaryOfBusinessResults",
        "bare",
        None,
    ]
    elements = (
        key_metrics * 14
        + list(METRIC_BY_ELEMENT)
        + near_misses
        + [f"jppfs_cor:{n}" for n in STATEMENT_LINES] * 6
    )
    members = rng.choice([MEMBERS, MEMBERS, ["_NonConsolidatedMember"]])
    rows = []
    for _ in range(count):
        element = rng.choice(elements)
        year = "CurrentYear" if str(element).startswith("jppfs") else rng.choice(YEARS)
        context = year + rng.choice(["Duration", "Instant"]) + rng.choice(members)
        rows.append(
            make_fact(
                doc_id,
                element,
                rng.choice([context] * 20 + ["FilingDateInstant", "", None]),
                rng.choice(NUMBERS + VALID_NUMBERS * 4),
                unit_id=rng.choice(["JPY"] * 4 + ["JPYPerShares", "USD", None]),
                item_name=rng.choice(["売上", "資産", None]),
            )
        )
    for section in rng.choices(
        ["BusinessRisks", "BusinessRisks", "Outlook"], k=rng.randrange(5)
    ):
        text = "。".join(rng.choices(SENTENCES, k=rng.randrange(5)))
        rows += [
            make_fact(
                doc_id,
                f"jpcrp_cor:{section}TextBlock",
                "FilingDateInstant",
                text,
                unit_id=None,
            )
        ] * 2
    rows = [row | {"row_seq": row_seq} for row_seq, row in enumerate(rows)]
    return rows + rows[:2]


def _generate_master_data(rng: Random) -> tuple[list[dict], list[dict]]:
    companies = [
        {
            "filer_code": code,
            "listing_status": rng.choice(["上場", "上場", "非上場", None]),
            "consolidated": rng.choice(["有", "無", "有 ", None]),
            "capital": rng.choice(
                [
                    "12.5",
                    "1e3",
                    "9223372036854775807",
                    "9223372036854775808",
                    "1,0",
                    None,
                ]
            ),
            "filer_name": rng.choice(["髙原㈱", "株式会社髙原", '"山", 川', None]),
            "address": rng.choice(["東市１－２\n別館", None]),
            "industry": rng.choice(["小売", "小売", "化学", None]),
            "corporate_number": rng.choice(
                ["0000000000001", f"00000000001{code[1:]:0>2}", None]
            ),
            "fetched_at": NOON,
        }
        for code in FILERS[:-1]
    ]
    managers = ["E1", None, "E1", "E99", "E2"]
    funds = [
        {
            "fund_code": f"G{number}",
            "fund_name": f"基金{number}",
            "filer_code": manager,
            "fetched_at": NOON,
        }
        for number, manager in enumerate(managers, 1)
    ]
    return companies, funds


def _generate_responses(
    rng: Random, stored_listings: list[dict], new_listings: list[dict]
) -> list[dict]:
    def simulate_refetch(day: date) -> list[dict]:
        edits = [
            {},
            {},
            {"seq_number": 7},
            {"withdrawal_status": "2"},
            {"filer_name": ""},
            {"doc_id": None},
        ]
        return [
            row | rng.choice(edits)
            for row in stored_listings
            if row["fetch_date"] == day and rng.random() < 0.8
        ]

    pages = [
        (make_page_body(new_listings[:20]), DAYS[0], 9),
        (make_page_body(new_listings[20:], status=200), DAYS[0], 9),
        (make_page_body(simulate_refetch(DAYS[1])), DAYS[1], 9),
        (make_page_body([]), DAYS[1], 10),
        (make_page_body(new_listings)[:-9], DAYS[1], 10),
        ('{"metadata": {"status": "500"}}', DAYS[2], 9),
        (make_page_body(new_listings[:3]), DAYS[2], 8),
        ("<p>Busy</p>", DAYS[3], 9),
        (make_page_body(simulate_refetch(DAYS[4])), DAYS[4], 9),
        (make_page_body(simulate_refetch(DAYS[6]), status=None), DAYS[6], 9),
        (make_page_body(new_listings[:2]), date(2015, 12, 31), 9),
    ]
    return [
        make_response(reply_id, *page)
        for reply_id, page in enumerate(rng.sample(pages, len(pages)))
    ]


def _generate_archives(rng: Random, doc_ids: list[str]) -> list[dict]:
    archives = []
    for archive_id, doc_id in enumerate(rng.choices(doc_ids, k=2 * len(doc_ids))):
        valid_zip = make_facts_zip(
            _generate_facts(rng, doc_id, 12), rng.choice(["utf-16-le", "utf-16-be"])
        )
        content = rng.choice(
            [valid_zip] * 5
            + [valid_zip[:-30], make_facts_zip([]), b'{"error": 404}', b"", None]
        )
        archives.append(
            make_archive(archive_id, doc_id, content, hour=rng.choice([9, 10]))
        )
    return archives


def _make_consecutive_year_facts(doc_id: str) -> list[dict]:
    """Build three consecutive years of healthy financials, which random data rarely produces."""
    values = {"RateOfReturnOnEquity": "0.05", "EquityToAssetRatio": "1"}
    values["NetCashProvidedByUsedInOperatingActivities"] = "0"
    years = ("CurrentYear", "Prior1Year", "Prior2Year")
    return [
        make_fact(doc_id, summary(name), f"{year}Duration", value)
        for name, value in values.items()
        for year in years
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    doc_ids = [f"D{number}" for number in range(400)]
    new_ids = [f"N{number}" for number in range(40)]
    listings = _generate_listings(rng, doc_ids)
    report_ids = {
        row["doc_id"] for row in listings if row["doc_type_code"] in ("120", "130")
    }
    loaded_ids = [
        doc_id
        for doc_id in doc_ids
        if rng.random() < (0.95 if doc_id in report_ids else 0.3)
    ] + ["orphan"]
    facts = [
        row
        for doc_id in loaded_ids
        for row in _generate_facts(rng, doc_id, rng.choice([1, 40, 60, 80]))
    ]
    companies, funds = _generate_master_data(rng)
    next_companies, next_funds = _generate_master_data(rng)
    company_records = [
        [row.get(name) for name in COMPANY_CELLS]
        for row in companies[:5] + next_companies[3:8]
    ]
    return {
        "raw_documents": [
            *listings,
            make_listing("steady", filer_code="E70", period_end="2024-03-31"),
        ],
        "raw_financial_facts": facts
        + _generate_facts(rng, loaded_ids[0], len(facts) // 2)
        + _make_consecutive_year_facts("steady"),
        "raw_companies": [
            *companies,
            companies[0] | {"filer_code": "E70", "listing_status": "上場"},
        ],
        "raw_funds": funds,
        "doc_types": [
            {"doc_type_code": code, "doc_type_name": f"Type, {code}"}
            for code in ("012", "120", "350")
        ],
        "fetch_progress": [
            {
                "fetch_date": day,
                "fetched_at": NOON,
                "doc_count": rng.choice([0, 70, 999]),
            }
            for day in DAYS[:6]
        ],
        "financial_fetch_progress": [
            {
                "doc_id": doc_id,
                "fetched_at": NOON,
                "row_count": count,
                "status": "done" if count else "empty",
            }
            for doc_id, count in zip(
                doc_ids[::2], rng.choices([0, 10, 42], k=len(doc_ids))
            )
        ],
        "list_replies": _generate_responses(
            rng, listings, _generate_listings(rng, new_ids)
        ),
        "fact_archives": _generate_archives(rng, doc_ids[:40] + new_ids),
        "code_lists": [
            make_code_list(1, "company", company_records[:2], hour=8),
            make_code_list(2, "company", company_records[:6], hour=9),
            make_code_list(
                3,
                "company",
                [*company_records[6:], [], ["E50"], ["", "no code"]],
                hour=9,
            ),
            make_code_list(4, "company", company_records, hour=10),
            make_code_list(5, "company", [], hour=10) | {"content": b"PK cut off"},
            make_code_list(
                6,
                "fund",
                [
                    [row.get(name) for name in FUND_CELLS] + ["surplus"]
                    for row in next_funds[1:]
                ],
            ),
            make_code_list(7, "other", []),
        ],
    }
