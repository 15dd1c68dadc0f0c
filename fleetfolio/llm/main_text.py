"""Extract the main text of web pages. Pages are processed independently, so no shuffle is needed."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetfolio.llm.batches import bounded_slices, byte_lengths
from fleetfolio.llm.block_rules import BlockRules
from fleetfolio.llm.html_blocks import Page
from fleetfolio.llm.rows import whole_text

MAX_BATCH_BYTES = 2**22
BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "link_density": pa.float64(),
            "stop_density": pa.float64(),
            "first_pass": pa.string(),
            "is_main": pa.bool_(),
        }
    )
)


def classify_blocks(html: Column | str, rules: BlockRules = BlockRules()) -> Column:
    """Return a page's blocks in order: ``text``, ``link_density``, ``stop_density``, ``first_pass`` and ``is_main``.

    Block-level tags and line breaks delimit blocks. Character references are decoded, whitespace is collapsed
    to a single space, and scripts, styles, comments and hidden elements are skipped.
    """

    def classify_page(source: str) -> list[tuple]:
        return [
            (block.text, block.link_density, *result)
            for block, *result in rules.classify(Page(source))
        ]

    @F.arrow_udf(from_arrow_type(BLOCKS_TYPE))
    def classify(pages: pa.Array) -> pa.Array:
        batches = bounded_slices(byte_lengths(pages), MAX_BATCH_BYTES)
        return pa.concat_arrays(
            [
                pa.array(map(classify_page, pages[batch].to_pylist()), BLOCKS_TYPE)
                for batch in batches
            ]
        )

    return classify.asNondeterministic()(whole_text(html))


def with_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with the main content blocks of ``html``, one per line.

    There is no limit on page length or nesting depth. Null, empty and boilerplate-only pages get an empty
    text. All rows are preserved in order, including duplicates.
    """
    main_blocks = F.filter(
        classify_blocks("html", rules), lambda block: block["is_main"]
    )
    return pages.withColumn("text", F.array_join(main_blocks["text"], "\n"))
