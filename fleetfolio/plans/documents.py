"""Document pipeline: ingest landed files, parse them, and build a catalog of typed fields."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.operators.documents import catalog
from fleetfolio.operators.documents.contents import extract_document_contents
from fleetfolio.operators.documents.extraction import (
    Extractor,
    LabelExtractor,
    with_extracted_fields,
)
from fleetfolio.operators.documents.field_sets import (
    CERTIFICATE_FIELD_SET,
    COMPONENT_FIELD_SET,
    FieldSet,
)
from fleetfolio.operators.documents.parsing import LayoutParser, Parser, parse_files
from fleetfolio.sources.files import FileSource
from fleetfolio.sources.warehouse import Warehouse
from fleetfolio.streaming.ingest import (
    INGESTED_AT_COLUMN,
    PARSED_AT_COLUMN,
    ingest_files,
)


@dataclass(frozen=True)
class DocumentJob:
    """A document pipeline, configured by file suffix, field set, table names, parser and extractor.

    Override a component with ``dataclasses.replace(CERTIFICATE_JOB, extractor=...)``.
    """

    suffix: str
    field_set: FieldSet
    raw_table: str
    readable_table: str
    catalog_table: str
    lists_tables_and_figures: bool = False
    parser: Parser = field(default_factory=LayoutParser)
    extractor: Extractor = field(default_factory=LabelExtractor)

    def read(self, files: DataFrame) -> DataFrame:
        """Return the parse tree, contents and fields of each parseable file in a batch or streaming DataFrame."""
        contents = extract_document_contents(
            parse_files(files, self.parser).drop("file_content")
        )
        return with_extracted_fields(contents, self.field_set, self.extractor)

    def append_new(
        self, warehouse: Warehouse, source: FileSource
    ) -> dict[str, DataFrame]:
        """Incrementally ingest and parse new files and extract their fields.

        Fields are stored alongside the text, so the parser and model process each file only once and
        derived tables need no join.
        """
        raw = ingest_files(warehouse, source, self.suffix, self.raw_table)
        documents = self.read(raw.stream()).withColumn(
            PARSED_AT_COLUMN, F.current_timestamp()
        )
        parsed = warehouse.append(self.readable_table, documents)
        return {self.raw_table: raw.read(), self.readable_table: parsed.read()}

    def derived_tables(self, documents: DataFrame) -> dict[str, DataFrame]:
        """Build the derived tables, which are recomputed from all parsed documents on each run."""
        tables = {
            self.catalog_table: catalog.catalog(
                documents, self.field_set, INGESTED_AT_COLUMN, PARSED_AT_COLUMN
            )
        }
        if self.lists_tables_and_figures:
            tables["tables"] = catalog.explode_tables(
                documents, *catalog.EQUIPMENT_IDENTITY, PARSED_AT_COLUMN
            )
            tables["figures"] = catalog.explode_figures(
                documents, *catalog.EQUIPMENT_IDENTITY, PARSED_AT_COLUMN
            )
        return tables

    def refresh(self, warehouse: Warehouse, source: FileSource) -> dict[str, DataFrame]:
        """Process the available files, then stop. Return all output tables by name."""
        appended_tables = self.append_new(warehouse, source)
        return appended_tables | warehouse.replace_all(
            self.derived_tables(appended_tables[self.readable_table])
        )


CERTIFICATE_JOB = DocumentJob(
    ".pdf",
    CERTIFICATE_FIELD_SET,
    "raw_reports",
    "readable_reports",
    "catalog",
    lists_tables_and_figures=True,
)
COMPONENT_JOB = DocumentJob(
    ".doc",
    COMPONENT_FIELD_SET,
    "raw_data_sheets",
    "readable_data_sheets",
    "component_catalog",
)
