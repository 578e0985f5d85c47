"""Small input tables with frequent edge cases: nulls, ties, duplicates, hot keys and malformed values.

All data is synthetic, including the names and the corrupted text.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import page

NUMBERS = [f"04{index:02d}7{index % 10}7{index:03d}" for index in range(40)]
NAMES = [
    "GRAND HÔTEL",
    "Gîte  d'Aval ",
    "gîte d'aval",
    'A "B", C\\',
    "a\nb",
    "c\r\nd",
    "NA",
    "",
    None,
]
DATES = [
    "09-08-1960",
    "1-2-2020",
    "31-02-2020",
    "01-01-2023",
    "2020-01-01",
    " 01-01-2020",
    "1-1-20",
    "",
    None,
]
ZIPCODES = ["1000", "1000", "1000", "4020", "9000", " 1000", "100", "", None]
CODES = [
    "70",
    "70",
    "60",
    "71",
    "9901",
    "9904",
    "9904",
    "10",
    "14",
    "100",
    "54",
    "55",
    "17",
    "43",
    "630",
    "54/58",
    "10/15",
    "20/58",
    "10/49",
    "21/28",
    "29/58",
    " 70",
    "10/15 ",
    "Entity name",
    " ",
    "",
    None,
]
EDGE_CASE_AMOUNTS = [
    "0",
    "-0.001",
    "12.505",
    "-12,505",
    " 7.5 ",
    "1.2E+05",
    "+3",
    "1.234,56",
    "NaN",
    "néant",
    "",
    None,
]
STATUS_CODES = [200] * 14 + [304, 400, 404, 429, 500, None]
PERSONS = [
    f"{surname}, {given_name}"
    for surname in ("Aerts", "Bó", "Claes", "Dumont", "Éloy")
    for given_name in "ABCDEFGHIJ"
]


def dotted(number: str) -> str:
    return f"{number[:4]}.{number[4:7]}.{number[7:]}"


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.wanted_paths = {"filing_csv": [], "filing_pdf": [], "statute_pdf": []}

    def tables(self) -> dict[str, list]:
        return {
            **self.register(),
            "ledger": self.ledger(),
            "listing_response": self.log(
                [*self.deposit_listings(), *self.statute_listings()]
            ),
            "download": self.log(self.downloads()),
            "registry_page": self.log(
                [(self.number(), self.moment(), self.html()) for _ in range(160)]
            ),
            "fetch_outcome": self.log([self.outcome() for _ in range(600)]),
        }

    def number(self) -> str:
        return NUMBERS[0] if self.random.random() < 1 / 3 else self.pick(NUMBERS)

    def moment(self) -> datetime:
        """Return a random timestamp. Values often tie, fall exactly on boundaries, and span the spring DST change."""
        offset = timedelta(
            days=self.pick([0, 0, 1, 120]), minutes=30 * self.pick(range(8))
        )
        return (
            datetime(2026, 3, 29)
            + offset
            + timedelta(microseconds=self.pick([0, 0, 1]))
        )

    def amount(self) -> str | None:
        if self.random.random() < 0.25:
            return self.pick(EDGE_CASE_AMOUNTS)
        return f"{self.random.uniform(-0.4, 1) * 10 ** self.pick([2, 4, 4, 7, 10]):.2f}"

    def numbered(self, rows: list) -> list:
        return [
            (row_id, *row)
            for row_id, row in zip(
                self.random.sample(range(-5, 10**4), len(rows)), rows
            )
        ]

    def log(self, rows: list) -> list:
        rows = self.numbered(rows)
        return rows + self.random.sample(rows, len(rows) // 10)

    def register(self) -> dict[str, list]:
        units = [f"2.000.000.{index:03d}" for index in range(50)]

        def generate_child_rows(n_rows: int, *column_choices: list) -> list:
            parent_keys = (
                self.pick([dotted(self.number())] * 3 + [self.pick(units)])
                for _ in range(n_rows)
            )
            return self.numbered(
                [
                    (parent_key, *map(self.pick, column_choices))
                    for parent_key in parent_keys
                ]
            )

        enterprise_choices = [
            ["AC"] * 9 + ["ST", "ST", "ac", None],
            ["2"] * 12 + ["1", None],
            ["014"] * 6 + ["017", "416", None],
            DATES,
        ]
        nace_codes = ["55100", "55100", "55300", "55900", "62010", "47110", "551", None]
        code_choices = [
            ["Status", "JuridicalForm", "Nace2008", "Nace2025", "nace", None],
            ["AC", "014", "55100", "", None],
        ]
        return {
            "enterprise": [
                (dotted(number), *map(self.pick, enterprise_choices), -int(number))
                for number in NUMBERS[:36]
            ]
            + [("", "AC", "2", None, None, -(10**12))],
            "denomination": generate_child_rows(
                130, ["1", None], ["001", "001", "002", "003", None], NAMES
            ),
            "address": generate_child_rows(
                300,
                ["REGO", "REGO", "BAET", None],
                ZIPCODES,
                ["X"],
                ["Rue É", "rue  é", " ", None],
                ["1"],
            ),
            "activity": generate_child_rows(
                350, ["2008", None], nace_codes, ["MAIN", "MAIN", "SECO", None]
            ),
            "contact": generate_child_rows(
                40, ["TEL", None], ["null", "#1", " 1 ", None]
            ),
            "establishment": [
                (unit, dotted(self.number()), self.pick(DATES), -index)
                for index, unit in enumerate(units[:45])
            ],
            "registry_code": self.numbered(
                [
                    (
                        *map(self.pick, code_choices),
                        "FR",
                        self.pick([str(n), str(n), "", None]),
                    )
                    for n in range(150)
                ]
            ),
        }

    def ledger(self) -> list:
        filings = {
            (
                self.pick([self.number()] * 20 + ["", "12", None]),
                self.pick([*range(2018, 2026), 0, None]),
                str(self.pick(range(30))),
            )
            for _ in range(330)
        }
        return [
            (*filing, line_no, self.pick(CODES), self.amount())
            for filing in sorted(filings, key=str)
            for line_no in range(1, self.pick([2, 4, 25, 25]))
        ]

    def response(self, service: str, number: str, offset: int, listing: dict) -> tuple:
        payload = json.dumps(listing)
        body = self.pick(
            [payload] * 25
            + [payload[:-1], f"{payload} x", f"[{payload}]", "{}", "<html>", None]
        )
        content_type = self.pick(
            ["application/json;charset=UTF-8"] * 15 + ["Application/JSON", None]
        )
        return (
            service,
            number,
            offset,
            self.moment(),
            self.pick(STATUS_CODES),
            content_type,
            body,
        )

    def sparse(self, fields: dict) -> dict | int | None:
        """Return a JSON array element that may have missing or null fields, or may not be an object."""
        record = {
            key: self.pick([value] * 15 + [None])
            for key, value in fields.items()
            if self.random.random() > 0.04
        }
        return self.pick([record] * 30 + [None, 5])

    def deposit_listings(self):
        for _ in range(130):
            number, content = self.number(), []
            for _ in range(self.pick([0, 1, 2, 5])):
                year = self.pick(range(2020, 2026))
                reference = self.pick(["a", "b_1", "10", "9"])
                self.wanted_paths["filing_csv"].append(
                    f"csv/{number}/{year}_{reference}.csv"
                )
                self.wanted_paths["filing_pdf"].append(
                    f"pdfs/{number}/{year}_{reference}.pdf"
                )
                deposit = {
                    "id": str(self.pick(range(25))),
                    "enterpriseNumber": number,
                    "reference": reference,
                    "periodEndDateYear": self.pick([year] * 15 + ["soon"]),
                    "periodEndDate": f"{year}-{self.pick(['12-31', '12-31', '02-28', '02-30'])}",
                    "depositDate": f"{year + 1}-{self.pick(['07-31', '08-01'])}",
                    "migration": self.random.random() < 0.2,
                }
                content.append(self.sparse(deposit))
            yield self.response(
                "deposits",
                number,
                self.pick([0, 0, 10]),
                {"content": content, "totalPages": 1},
            )

    def statute_listings(self):
        for _ in range(260):
            number, deeds = self.number(), []
            for _ in range(self.pick([0, 1, 2, 2, 3, 3])):
                date = self.pick(
                    ["2021-01-01", "2023-12-31", "2030-01-01", "2022-02-30", "2022-1-1"]
                )
                document_id = self.pick("xyz")
                self.wanted_paths["statute_pdf"].append(
                    f"{number}_{date.replace('-', '')}_{document_id}.pdf"
                )
                status = self.pick(["DONE"] * 4 + ["done"])
                deeds.append(
                    self.sparse(
                        {
                            "documentId": document_id,
                            "deedDate": date,
                            "documentStatus": status,
                            "documentTitle": "t",
                        }
                    )
                )
            listing = {
                "statutes": deeds,
                "totalItems": self.pick([None, 3, 5, 99, 99, 99]),
            }
            yield self.response(
                "statutes", number, self.pick([0, 0, 20, 20, 40, 60, 10, -20]), listing
            )

    def filing_text(self) -> str | None:
        lines = [
            f'"{self.pick(CODES) or ""}","{self.amount() or ""}"'
            for _ in range(self.pick([0, 1, 3, 20, 20]))
        ]
        lines += self.random.sample(
            ["", "  ", "\t", "70,5,6", '"60"', '"Entity name","a ""b"" \\"', "#,1"],
            self.pick([0, 2]),
        )
        self.random.shuffle(lines)
        return self.pick(
            [self.pick(["", "\ufeff"]) + self.pick(["\n", "\r\n"]).join(lines)] * 12
            + [None]
        )

    def downloads(self) -> list:
        self.wanted_paths["filing_csv"] += 3 * [
            "csv/../2021_a.csv",
            "csv/12/2021_a.csv",
            f"csv/{NUMBERS[1]}/None_a.csv",
            f"csv/{NUMBERS[1]}/2021.csv",
            f"csv/{NUMBERS[1]}/0000_a.csv",
            f"csv/{NUMBERS[1]}/2021_.csv",
            "csv/2020_x/a.csv",
        ]
        rows = []
        for kind, paths in self.wanted_paths.items():
            for path in self.random.choices(paths, k=len(paths) * 3 // 2):
                content = self.pick(
                    [None, b"", self.random.randbytes(self.pick([10, 999, 1000]))]
                )
                bodies = (
                    (self.filing_text(), None)
                    if kind == "filing_csv"
                    else (None, content)
                )
                content_type = self.pick(["application/pdf", "application/PDF", None])
                rows.append(
                    (
                        kind,
                        path,
                        self.moment(),
                        self.pick(STATUS_CODES),
                        content_type,
                        *bodies,
                    )
                )
        return rows

    def html(self) -> str | None:
        fields = {
            "Numéro d'entreprise:": self.pick(["1"] * 8 + ["Pas de données"]),
            "Statut:": self.pick(["<b>Actif</b>"] * 4 + ["Pas de donn&eacute;es."]),
            "Dénomination:": self.pick(
                ["Grand&nbsp;H&#244;tel"] * 5 + ["Gîte<br>d'aval", "", "Pas de données"]
            ),
            "Nombre d'unités d'établissement (UE):": self.pick(
                ["0", "<b>1</b> liste", "aucune", "Pas de données"]
            ),
            "Adresse du siège:": "<table><tr><td>Rue</td></tr></table>",
        }
        director_choices = [
            [PERSONS[0], PERSONS[1].upper()],
            PERSONS,
            PERSONS,
            ["ACME", ", A", "X ,&nbsp;Y, Jr"],
            [*map(dotted, NUMBERS)],
        ]
        directors = [
            (self.pick(self.pick(director_choices)), self.pick("gga"))
            for _ in range(self.pick([0, 1, 2, 3, 8]))
        ]
        return self.pick([page(fields, directors)] * 12 + [page(fields), "", None])

    def outcome(self) -> tuple:
        number = self.number()
        raw_number = self.pick(
            [dotted(number)] * 6 + [number, f"BE {number}", "inconnu", "12"]
        )
        fetch_result = (
            self.pick(STATUS_CODES[10:]),
            self.pick([3, 0, -1, None]),
            self.pick(["boom", None]),
        )
        return (
            raw_number,
            self.pick(["filings", "statutes", "other"]),
            self.moment(),
            *fetch_result,
        )
