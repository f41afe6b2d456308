"""Extract the main text of web pages using wrapper induction over all pages of each host.

Pages are parsed twice, once for their outlines and once for their text, to avoid storing
intermediate text. They are shuffled at most once, and only if the block classifications are too
large to broadcast.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from capweave.llm.batches import apply_in_slices, sanitize_text
from capweave.llm.pages.articles import ClassifiedPage
from capweave.llm.pages.dom import parse_page
from capweave.llm.pages.induction import classify_blocks
from capweave.llm.pages.outlines import OUTLINE_SCHEMA, outline
from capweave.llm.urls import url_host
from capweave.sources.scratch import materialize, release


def extract_main_text(
    pages: DataFrame, page_id: str = "page_id", url: str = "url", markup: str = "html"
) -> DataFrame:
    """Return the id, URL and extracted article ``text`` for each row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed. Character references are decoded, whitespace is collapsed, and blocks are joined in
    document order. Null markup yields an empty string. A host's only page is classified from its
    markup alone; pages without a host are treated as one site. Duplicate rows are preserved, other
    columns are dropped, and an empty input yields an empty result.
    """
    host = F.xxhash64(url_host(url))
    sanitized_markup = sanitize_text(markup)
    keyed_pages = pages.select(
        F.struct(page_id, url).alias("row"),
        host.alias("host"),
        F.unhex(F.sha2(F.concat_ws(" ", host, markup), 256)).alias("page"),
        sanitized_markup.alias("markup"),
    )
    arrow_type = to_arrow_type(DataType.fromDDL(OUTLINE_SCHEMA))

    def build_outlines(markups: pa.Array) -> pa.Array:
        return pa.array(
            [outline(parse_page(html)) for html in markups.to_pylist()], arrow_type
        )

    parsed = keyed_pages.select(
        "page",
        "host",
        apply_in_slices(build_outlines, OUTLINE_SCHEMA, "markup").alias("outline"),
    )
    outlines = materialize(
        parsed.dropDuplicates(["page"]).select("page", "host", "outline.*")
    )
    classified_blocks = classify_blocks(outlines)
    release(outlines)
    text = apply_in_slices(_extract_texts, "string", "markup", "blocks")
    return keyed_pages.join(classified_blocks, "page", "left").select(
        "row.*", text.alias("text")
    )


def _extract_texts(markups: pa.Array, learnt: pa.Array) -> pa.Array:
    pages = zip(markups.to_pylist(), learnt.to_pylist())
    texts = [
        ClassifiedPage(parse_page(markup), blocks or ()).main_text()
        for markup, blocks in pages
    ]
    return pa.array(texts, pa.string())
