"""Parse files by detected content type rather than file extension, and recover content from corrupt files."""

from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.decoders import Decoder, docx_to_html
from fleetfolio.operators.documents.parsing import (
    LayoutParser,
    explode_elements,
    make_parse_error,
    parse_files,
)

# Magic bytes for each binary format.
FILE_SIGNATURES = {
    "pdf": (b"%PDF-",),
    "docx": (b"PK\x03\x04",),
    "doc": (b"\xd0\xcf\x11\xe0",),
    "image": (b"\x89PNG", b"\xff\xd8\xff", b"II*\x00", b"MM\x00*"),
}


def detect_file_format(content: Column) -> Column:
    """Classify content as one of the binary formats, ``html``, ``cut_off_html``, ``empty`` or ``unknown``."""
    text = F.make_valid_utf8(content.cast("string"))
    text_format = (
        F.when(F.length(content) == 0, "empty")
        .when(text.rlike(r"(?i)</html>\s*+\z"), "html")
        .when(text.rlike(r"\A\x{FEFF}?\s*<"), "cut_off_html")
    )
    return F.coalesce(_detect_binary_format(content), text_format, F.lit("unknown"))


@dataclass(frozen=True)
class RecoveringParser:
    """Parser that dispatches binary formats to ``decoders`` and recovers complete blocks from malformed HTML.

    Only the content of files that have a decoder is sent to Python workers. For OCR, register an engine
    as the ``image`` or ``pdf`` decoder. A decoder exception fails only the affected file.
    """

    decoders: Mapping[str, Decoder] = field(
        default_factory=lambda: {"docx": docx_to_html}
    )
    layout: LayoutParser = field(default_factory=LayoutParser)

    def __call__(self, content: Column, path: Column) -> Column:
        file_format = _detect_binary_format(content)
        has_decoder = file_format.isin(*self.decoders)
        decoded = self._decode(file_format, F.when(has_decoder, content))
        html = F.when(
            file_format.isNull(), F.make_valid_utf8(content.cast("string"))
        ).otherwise(decoded["html"])
        parse_error = (
            F.when(~has_decoder, make_parse_error("no_decoder", file_format))
            .when(
                decoded["problem"].isNotNull(),
                make_parse_error("decoder_failed", decoded["problem"]),
            )
            .when(~html.contains("<").eqNullSafe(True), make_parse_error("no_layout"))
        )
        return self.layout.tree(html, path, parse_error)

    def _decode(self, file_format: Column, content: Column) -> Column:
        decoders = dict(self.decoders)

        def try_decode(format_name: str, data: bytes | None) -> dict:
            try:
                return {} if data is None else {"html": decoders[format_name](data)}
            except Exception as exc:
                return {"problem": f"{type(exc).__name__}: {exc}"}

        def decode_batch(format_names: pa.Array, contents: pa.Array) -> pa.Array:
            results = list(
                map(try_decode, format_names.to_pylist(), contents.to_pylist())
            )
            return pa.array(
                results, pa.struct({"html": pa.string(), "problem": pa.string()})
            )

        return F.arrow_udf(decode_batch, "struct<html: string, problem: string>")(
            file_format, content
        )


def recover_elements(
    files: DataFrame, *passthrough_cols: str, parser: RecoveringParser | None = None
) -> DataFrame:
    """Return each file's elements in reading order, with the detected format and any failure reason."""
    parsed = parse_files(
        files.withColumn("format", detect_file_format(F.col("file_content"))),
        parser or RecoveringParser(),
    )
    return explode_elements(
        parsed.withColumn("reason", F.col("parsed.error_status.reason")),
        "format",
        "reason",
        *passthrough_cols,
    )


def _detect_binary_format(content: Column) -> Column:
    signatures = [
        (name, F.lit(prefix))
        for name, prefixes in FILE_SIGNATURES.items()
        for prefix in prefixes
    ]
    return F.coalesce(
        *[F.when(F.startswith(content, prefix), name) for name, prefix in signatures]
    )
