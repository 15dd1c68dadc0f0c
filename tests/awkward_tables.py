"""Small synthetic input tables covering nulls, ties, duplicates, boundary dates and rounding midpoints.

Values are drawn from low-cardinality pools, so keys collide far more often than in real data.
"""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from pyspark.sql.types import StructType

from fleetfolio.operators.documents import report_tables
from fleetfolio.operators.documents.field_sets import (
    CERTIFICATE_FIELD_SET,
    COMPONENT_FIELD_SET,
)
from fleetfolio.queries import REPORTING_DATE
from fleetfolio.queries.feeds.costs import REFRESH_WORKLOAD_ID
from fleetfolio.queries.search.chunks import LAST_SYNC
from fleetfolio.sources.schemas import SCHEMAS
from tests.support import make_html_table, write_input_file, make_html_page

# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = ["", " ", "a", "B", "ｚ", "𝒳"]
MONDAY = datetime(2026, 1, 5, tzinfo=UTC)
BOUNDARY_TIMESTAMPS = [
    boundary + timedelta(microseconds=offset)
    for boundary in (LAST_SYNC, MONDAY)
    for offset in (-1, 0, 1)
]

VALUES_BY_TYPE = {
    "string": EDGE_CASE_STRINGS,
    "int": [0, 1],
    "double": [0.0, 0.05, -0.05, 0.15, 0.25, 1.04, -2.35, 1234567.89],
    "date": [
        REPORTING_DATE + timedelta(days)
        for days in (-400, -91, -90, -1, 0, 29, 30, 89, 90)
    ],
    "timestamp": BOUNDARY_TIMESTAMPS,
    "decimal(18,4)": [Decimal("0.005"), Decimal("-0.015"), Decimal("1.2345")],
}
VALUES_BY_COLUMN = {
    "asset_id": [f"A{i}" for i in range(25)],
    "work_order_id": [f"W{i}" for i in range(60)],
    "facility_id": ["FAC-001", "FAC-002", "fac-001", "", "FAC-003"],
    "manufacturer": ["Quorvane Industrial", "Acme", "ACME", "Acmé", "Akme Co", "&", ""],
    "equipment_type": ["Soft Start Cabinet", "Brake Chopper Module", ""],
    "operational_status": ["Active", "active", "Under Maintenance", "Decommissioned"],
    "ip_rating": ["IP67", "ip67"],
    "status": ["Open", "Open ", "In Progress", "Completed", "Cancelled"],
    "work_order_type": [
        "Emergency Repair",
        "Corrective Repair",
        "Preventive Maintenance",
    ],
    "priority": ["Critical", "High"],
    "contract_status": ["Active", "Expired", "Expiring Soon"],
    "certification_status": ["PASS", "CONDITIONAL", "Pass"],
    "compliance_standards": ["A, B,,A", ["A, B", " C"], ["A", 1], "", 7],
    "weight_kg": [1, 0.25, 0.125, "3"],
    "operating_temp_min_c": [-0.05, 70],
    "operating_temp_max_c": [0.1, 5],
    "sku_name": ["S", "T", "U"],
    "cloud": ["C", "D"],
    "usage_metadata": [
        {"dlt_pipeline_id": workload_id} for workload_id in (REFRESH_WORKLOAD_ID, None)
    ],
    "pricing": [{"default": price} for price in (Decimal(1), Decimal("0.3333"), None)],
    "folder": ["/library/a", "/library/a_", "/library/%", ""],
    "route": ["documents", "data"],
}
CELL_VALUES = [
    "",
    "PASS",
    "FAIL",
    " a <b>b</b>",
    "&lt;1",
    "MOUNTING surface",
    "±0.5 mm",
    "±.5 mm",
    "-2",
    "6.5",
    "7 kg",
    "7kg",
]
REPORT_FIELD_VALUES = {
    "Weight": ["5 kg", "-0.5 kg", "5. kg", "5 kg "],
    "Operating Temp Range": ["-5&deg;C to 7.5°C", "5°C to"],
    "Report Date": ["2025-11-18", "2025-11-19", "2025-02-30"],
    **{field.label: CELL_VALUES for field in COMPONENT_FIELD_SET.fields},
    **{
        field.label: VALUES_BY_COLUMN.get(field.name, EDGE_CASE_STRINGS)
        for field in CERTIFICATE_FIELD_SET.fields[1:6]
    },
}
WORDS = ["Pump", "pump", "seal", "é", "🔧", "?", "x1", "valve"]


class EdgeCaseTableGenerator(Random):
    def write(self, output_dir: Path) -> None:
        tables = {
            "facilities": self.rows("facilities", 8, "facility_id"),
            "equipment_inventory": self.rows("equipment_inventory", 200, "asset_id"),
            "work_orders": self.rows("work_orders", 150, "work_order_id"),
            "manufacturer_contracts": self.rows(
                "manufacturer_contracts", 14, "contract_id"
            ),
            "list_prices": self.rows(
                "list_prices", 14, "sku_name", "cloud", "price_start_time"
            ),
        }
        tables = {name: rows + rows[:3] for name, rows in tables.items()}
        tables["equipment_inventory"] += [
            {"asset_id": "A0", "manufacturer": name}
            for name in ("acm", "ACME.", "-", "z")
        ]
        usage_rows = self.rows(
            "billing_usage", 200, "sku_name", "cloud", "usage_date", "usage_start_time"
        )
        document_versions = [
            self.delivery(i, modified_at)
            for i in range(12)
            for modified_at in self.sample(BOUNDARY_TIMESTAMPS[:4], 2)
        ]
        tables |= {
            "billing_usage": usage_rows,
            "report_files": [
                self.file(f"/landed/{i}.{self.choice(['pdf', 'pdf', 'doc', 'PDF'])}")
                for i in range(60)
            ],
            "library_files": [self.file(f"/library/a/{i}.pdf") for i in range(20)],
            "parsed_reports": [self.parsed_report(f"/archive/{i}") for i in range(60)],
            "extraction_replies": [self.reply(f"/archive/{i}") for i in range(5, 70)],
            "prepared_documents": document_versions + document_versions[:3],
            "search_questions": [
                row | {"question": self.prose(3)}
                for row in self.rows("search_questions", 20)
            ],
            "embeddings": [self.vector(i) for i in range(30)],
        }
        questions = [
            "Why conditional?",
            "How many assets by site?",
            "Which tests did our assets fail?",
            "Count assets",
            "",
            None,
        ]
        tables["assistant_questions"] = [
            {"question_id": i, "question": text} for i, text in enumerate(questions)
        ]
        tables["certificate_letters"] = tables["original_files"] = tables[
            "library_files"
        ]
        for name, rows in tables.items():
            write_input_file(output_dir, name, rows)

    def maybe(self, values):
        return None if self.random() < 0.15 else self.choice(values)

    def prose(self, max_words: int) -> str:
        return " ".join(self.choices(WORDS, k=self.randint(0, max_words)))

    def rows(self, table_name: str, num_rows: int, *non_null_cols: str) -> list[dict]:
        def generate_value(field, row_index):
            values = VALUES_BY_COLUMN.get(field.name) or VALUES_BY_TYPE.get(
                field.dataType.simpleString()
            )
            return (
                row_index
                if values is None
                else (
                    self.choice(values)
                    if field.name in non_null_cols
                    else self.maybe(values)
                )
            )

        schema = StructType.fromDDL(SCHEMAS[table_name])
        return [
            {field.name: generate_value(field, row_index) for field in schema}
            for row_index in range(num_rows)
        ]

    def report_tables(self) -> list[str]:
        labels = self.choices(list(REPORT_FIELD_VALUES), k=25)
        cover_rows = [
            [
                self.choice([label, label.upper()]),
                self.choice(REPORT_FIELD_VALUES[label]),
            ]
            for label in labels
        ]
        tables = [make_html_table(["Field", "Value"], *cover_rows)]
        layouts = [
            report_tables.TEST_HEADERS,
            report_tables.TOLERANCE_HEADERS,
            report_tables.MATERIAL_HEADERS,
        ]
        for layout in self.choices(layouts, k=3):
            body_rows = [
                self.choices(CELL_VALUES, k=self.randint(0, 8))
                for _ in range(self.randint(0, 4))
            ]
            tables.append(
                make_html_table(self.choices(list(layout.values()), k=7), *body_rows)
            )
        return tables

    def file(self, path: str) -> dict:
        blocks = [
            f"<{tag}>{self.prose(3)}</{tag}>" for tag in ("h1", "H1", "h2", "figure")
        ] + self.report_tables()
        blocks += ["</section><section>", f"<p>{self.prose(2000)}</p>"]
        content = make_html_page(
            *self.sample(blocks, self.randint(0, len(blocks)))
        ).encode()[: self.choice([None] * 8 + [0, 30])]
        return {
            "file_path": path,
            "file_modified_at": MONDAY,
            "file_size_bytes": len(content),
            "file_content": content,
        }

    def parsed_report(self, path: str) -> dict:
        blocks = [("table", table) for table in self.report_tables()]
        blocks += [
            (element_type, self.prose(2))
            for element_type in ("title", "title", "figure", "text", None)
        ]
        elements = [
            {
                "type": element_type,
                "page": self.maybe([1, 2, 3]),
                "content": self.maybe([text]),
                "description": self.maybe(EDGE_CASE_STRINGS),
            }
            for element_type, text in self.sample(blocks, len(blocks))
        ]
        document = {
            "pages": self.maybe([[], [{"page": 1}]]),
            "elements": self.maybe([elements] * 8 + [[]]),
        }
        tree = {
            "document": self.maybe([document]),
            "error_status": self.choice([None] * 20 + ["", [], [{}]]),
        }
        return {
            "file_path": path,
            "file_size_bytes": 1,
            "ingested_at": MONDAY,
            "parsed_doc": self.json_text(tree),
        }

    def reply(self, path: str) -> dict:
        fields = {
            name: self.maybe(VALUES_BY_COLUMN.get(name, EDGE_CASE_STRINGS))
            for name in CERTIFICATE_FIELD_SET.names
        }
        return {
            "file_path": path,
            "file_name": self.maybe(EDGE_CASE_STRINGS),
            "replied_at": MONDAY,
            "reply": self.json_text(fields),
        }

    def delivery(self, doc_id: int, modified_at: datetime) -> dict:
        def generate_chunk() -> dict:
            texts = {
                name: self.maybe([self.prose(2)])
                for name in ("chunk_to_embed", "chunk_to_retrieve")
            }
            chunk_id = self.maybe([*EDGE_CASE_STRINGS, *[f"c{doc_id}"] * 6])
            return {
                "chunk_id": chunk_id,
                "chunk_position": self.maybe([0]),
                "pages": self.maybe([[], [1]]),
                **texts,
            }

        document = {
            "source_uri": self.maybe(["uri"]),
            "contents": [generate_chunk() for _ in range(self.randint(0, 5))],
        }
        version = {
            "file_path": f"/library/a{'_b'[doc_id % 2]}/{doc_id}",
            "file_modified_at": modified_at,
        }
        return {
            **version,
            "file_size_bytes": 1,
            "prepared_doc": self.json_text({"document": document}),
        }

    def vector(self, vec_id: int) -> dict:
        vectors = [
            [0.0] * 64,
            [1.0] * 64,
            [1.0] * 63,
            [float("nan")] * 64,
            [self.random() for _ in range(64)],
        ]
        return {
            "vec_id": vec_id,
            "label": self.maybe([0, 1]),
            "embedding": self.maybe(vectors),
        }

    def json_text(self, value: dict) -> str | None:
        text = json.dumps(value)
        return self.choice(
            [text] * 25 + [None, text[:-1], f"{text} Done.", f"[{text}]"]
        )
