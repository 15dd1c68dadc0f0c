"""Field definitions for document extraction, shared by the prompt, the response schema and the label rules."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetfolio.functions.text import NUMBER, extract_number


@dataclass(frozen=True)
class DocumentField:
    """A field to extract and its label in the document.

    Numeric fields set ``number_layout``, a regex that matches the entire raw value and captures the number in group 1.
    """

    name: str
    label: str
    number_layout: str | None = None
    examples: tuple[str, ...] = ()

    def typed(self, raw_value: Column) -> Column:
        """Convert a raw value to the field's type; null if it is empty or does not match ``number_layout``."""
        return (
            extract_number(raw_value, self.number_layout)
            if self.number_layout
            else F.nullif(raw_value, F.lit(""))
        )


@dataclass(frozen=True)
class FieldSet:
    name: str
    document_kind: str
    fields: tuple[DocumentField, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def as_text(self) -> "FieldSet":
        """Return a copy of the field set that treats numeric fields as raw text."""
        return replace(
            self,
            fields=tuple(replace(field, number_layout=None) for field in self.fields),
        )


CERTIFICATE_FIELD_SET = FieldSet(
    "certificate",
    "equipment certification report",
    (
        DocumentField("equipment_name", "Equipment Type"),
        DocumentField("model_number", "Model Number"),
        DocumentField("manufacturer", "Manufacturer"),
        DocumentField("equipment_type", "Equipment Type"),
        DocumentField("certification_id", "Certification ID"),
        DocumentField("certification_status", "Certification Status"),
        DocumentField("safety_rating", "Safety Standard"),
        DocumentField("material_type", "Material (Primary)"),
        DocumentField("weight_kg", "Weight", f"({NUMBER}) kg"),
        DocumentField("voltage_rating", "Voltage Rating"),
        DocumentField("ip_rating", "IP Rating"),
        DocumentField(
            "operating_temp_min_c",
            "Operating Temp Range",
            f"({NUMBER})°C to {NUMBER}°C",
        ),
        DocumentField(
            "operating_temp_max_c",
            "Operating Temp Range",
            f"{NUMBER}°C to ({NUMBER})°C",
        ),
        DocumentField("compliance_standards", "Compliance Standards"),
    ),
)

COMPONENT_FIELD_SET = FieldSet(
    "component",
    "component data sheet",
    (
        DocumentField(
            "model_number", "Model Number", examples=("LRX-2040-A1", "CPB-771")
        ),
        DocumentField("rated_voltage", "Rated Voltage", examples=("24V DC", "400V AC")),
        DocumentField("rated_watts", "Rated Watts", examples=("75W", "1,500W")),
        DocumentField(
            "components",
            "Components",
            examples=("contactor, fuse holder, cooling fan",),
        ),
    ),
)
