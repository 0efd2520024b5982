"""Random tables sampled from small sets of edge-case values to force ties and key collisions.

All names, corrupted strings and numbers here are synthetic test data.
"""

from datetime import timedelta
from random import Random

from tests.support.tables import day

HOT_CUSTOMER_ID = 0
CUSTOMER_IDS = [None, -7, 2**63 - 1, *range(1, 70)]

CUSTOMER_CHOICES = {
    "surname": [
        *(
            None,
            "",
            " ",
            "?",
            "??",
            "Mason",
            "MASON",
            " mason",
            "Mas?n",
            "?ason",
            "Ma?on",
        ),
        *(
            "Jason",
            "Mahon",
            "Mason ",
            "León",
            "León",
            "Le?n",
            'O\'Neil, "Jr"',
            "M%_on",
        ),
        *(
            "\U00020bb7田",
            "?田",
            "\U00020bb7?",
            "ÅS",
            "ås",
            "Dix\non",
            "Dix?on",
            "Maso?n",
        ),
    ],
    "age": [None, -1, 17, 18, 30, 31, 40, 41, 50, 51, 60, 61, 124],
    "gender_id": [None, 1, 1, 2, 2, 3, 4, 9],
    "estimated_salary": [
        None,
        0,
        "0.01",
        "10.01",
        50_000,
        50_000,
        "71234.56",
        "999999999999.99",
    ],
    "geography_id": [None, 0, 1, 1, 1, 2, 3, 4, 2**40],
    "bank_doj": [
        *(
            "5/3/2019",
            "05/03/2019",
            " 29/2/2020 ",
            "31/12/2020",
            "1/10/2021",
            "30/11/2021",
        ),
        *(
            "5/3/2019",
            "1/10/2021",
            "15/1/2022",
            "2/2/2022",
            "2/2/2022",
            None,
            "",
            "unknown",
        ),
        *(
            "29/2/2021",
            "3/25/2020",
            "5/3/19",
            "2019-03-05",
            "5/3/2019 10:00",
            "5/3/2019\n",
        ),
    ],
}

ACCOUNT_CHOICES = {
    "credit_score": [None, 0, 579, 580, 669, 670, 739, 740, 799, 800, 999],
    "tenure": [None, -1, 0, 1, 5, 6, 9],
    "balance": [
        *(
            None,
            "-250000.10",
            "-0.01",
            0,
            0,
            0,
            "0.01",
            "40.99",
            41,
            60,
            "60.01",
            25_000,
            50_000,
        ),
        *(
            "50000.50",
            50_001,
            100_000,
            "100000.01",
            150_001,
            200_000,
            "200000.01",
            9 * 10**11,
        ),
    ],
    "num_of_products": [None, 0, 1, 1, 2, 2, 4],
    "has_cr_card": [None, 0, 0, 1, 1, 1, 2],
    "is_active_member": [None, 0, 0, 0, 1, 1, 7],
    "exited": [None, 0, 0, 0, 0, 1, 1, 7],
}

# Replacement values for a field in a raw CSV line. Most are invalid; some are valid in certain columns.
EDGE_CASE_FIELDS = [
    *(
        "",
        '""',
        " ",
        '"12"',
        "007",
        "-0",
        "+1",
        " 1",
        "1e3",
        "1.",
        ".5",
        "1.5",
        "1.234",
        '"1,000"',
    ),
    *(
        "2147483648",
        "9223372036854775808",
        "10000000000000000",
        "9999999999999999.99",
        "١",
    ),
    *(
        '"a ""b"", c?"',
        '"open',
        'in"side',
        '"a"b',
        '""""',
        "a,b",
        "5.3.2019",
        '" 5/3/2019"',
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate all ten tables, with one hot customer ID skewing both sides of every customer join."""
    rng = Random(seed)
    return {
        "customerinfo": _with_duplicates(rng, _rows(rng, CUSTOMER_CHOICES, 260)),
        "churn": _with_duplicates(rng, _rows(rng, ACCOUNT_CHOICES, 200)),
        "churn_updates": _with_duplicates(
            rng, _generate_updates(rng, ACCOUNT_CHOICES, 500)
        ),
        "customerinfo_updates": _with_duplicates(
            rng, _generate_updates(rng, CUSTOMER_CHOICES, 200)
        ),
        "customer_extracts": _with_duplicates(rng, _generate_lines(rng, 400)),
        "geographies": [
            (1, "North"),
            (2, "South"),
            (3, "South"),
            (4, None),
            (5, "Unsettled"),
        ],
        "gender": [(1, "Male"), (2, "Female"), (3, "Female"), (4, None)],
        "exitcustomer": [(0, None), (1, "Exited")],
        "creditcard": [(0, "No card"), (1, "Card holder"), (2, "Card holder")],
        "activecustomer": [
            *(
                ("0", "Inactive"),
                (" +1 ", "Active"),
                ("01", None),
                ("", ""),
                ("  ", "Blank"),
            ),
            *(
                (None, "Missing"),
                ("7.0", "Fraction"),
                ("\t7", "Tabbed"),
                ("9" * 12, "Too long"),
            ),
        ],
    }


def _rows(
    rng: Random, choices: dict[str, list], count: int, ids: list = CUSTOMER_IDS
) -> list:
    def make_row() -> dict:
        values = {column: rng.choice(choices[column]) for column in choices}
        return values | {
            "customer_id": HOT_CUSTOMER_ID if rng.random() < 0.3 else rng.choice(ids)
        }

    return [make_row() for _ in range(count)]


def _generate_updates(rng: Random, choices: dict[str, list], count: int) -> list[dict]:
    """Generate updates at or near month ends and period boundaries, leaving some months empty."""
    updates = _rows(rng, choices, count, [*CUSTOMER_IDS[:30], *range(100, 110)])
    for update, update_id in zip(updates, rng.sample(range(count), count)):
        changed_at = day(
            rng.choice([0, 1, 7, 30, 31, 37, 60, 61, 69, 90, 91, 120, 250, 280, 366]),
            microseconds=rng.choice([0, 0, 0, -1, 1, rng.randrange(86_400_000_000)]),
        )
        delay_seconds = rng.choice([0, 0, -60, 86_400, 86_400.000001, 40 * 86_400])
        update |= {
            "update_id": update_id,
            "changed_at": changed_at,
            "sent_at": changed_at + timedelta(seconds=delay_seconds),
            "is_delete": rng.random() < 0.12,
        }
    return updates


def _generate_lines(rng: Random, count: int) -> list[tuple]:
    def make_line() -> str:
        fields = [
            "4100000001",
            "Maso?n",
            "35",
            "1",
            "50000.5",
            "2",
            "05/03/2019",
            "surplus",
        ]
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            fields[rng.randrange(7)] = rng.choice(EDGE_CASE_FIELDS)
        line = ",".join(fields[: rng.choice([7] * 10 + [6, 8])])
        return rng.choice([line] * 20 + ["", ",,,,,,", " , ", '"",,,,,,'])

    return [
        (f"branch{index % 3}.csv", 1 + index // 3, make_line())
        for index in range(count)
    ]


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows
