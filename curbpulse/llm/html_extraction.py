"""Main-text extraction from web pages using per-host wrapper induction.

Pages are parsed map-side, so only compressed trees of their visible text are shuffled. Each host's pages are
hashed into cohorts of bounded size, and each cohort induces its own wrapper from all of its pages. This spreads
large hosts across the cluster.
"""

import json
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.llm.kernels import map_texts
from curbpulse.llm.page_trees import Node, parse_page
from curbpulse.llm.rows import TEXT, skew_aware_join
from curbpulse.llm.wrappers import SiteWrapper

PAGE_ID, URL, HTML = "page_id", "url", "html"
COHORT_PAGES = 32

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


def _serialize_page_trees(pages: pa.Array) -> pa.Array:
    trees = (
        json.dumps(parse_page(html), ensure_ascii=False) for html in pages.to_pylist()
    )
    return pa.array([zlib.compress(tree.encode(), 1) for tree in trees], pa.binary())


def _deserialize_node(fields: list) -> Node:
    *node_fields, children = fields
    return Node(*node_fields, [_deserialize_node(child) for child in children])


def _extract_cohort(cohort: pa.Table) -> pa.Table:
    cohort = cohort.sort_by([(PAGE_ID, "ascending"), ("tree", "ascending")])
    pages = [
        _deserialize_node(json.loads(zlib.decompress(tree)))
        for tree in cohort["tree"].to_pylist()
    ]
    sites = [pages] if cohort["host"][0].as_py() else [[page] for page in pages]
    texts = [text for site in sites for text in map(SiteWrapper(site).extract, site)]
    return cohort.select([PAGE_ID, URL]).append_column(
        TEXT, pa.array(texts, pa.string())
    )


def extract_articles(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return one row per page with ``page_id``, ``url`` and the article ``text``, one block per line.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and reader comments are removed. Pages are parsed
    in full regardless of length or depth. A null or empty page yields empty text. If a page has no host or is the
    only one on its host, extraction relies on its markup alone. Duplicate pages each get a row, and their shared text
    is not mistaken for a template. Ties between candidate articles go to the first. Other columns are not read.
    """
    host = F.lower(F.regexp_extract(F.coalesce(URL, F.lit("")), _HOST, 1)).alias("host")
    hosts = pages.groupBy(host).agg(
        F.ceil(F.count("*") / cohort_pages).alias("cohorts")
    )
    parsed = pages.select(
        PAGE_ID,
        URL,
        host,
        map_texts(_serialize_page_trees, HTML, "binary").alias("tree"),
    )
    salted = skew_aware_join(parsed, hosts, "host").withColumn(
        "cohort", F.pmod(F.xxhash64(PAGE_ID, URL), "cohorts")
    )
    schema = pages.select(PAGE_ID, URL, F.col(HTML).alias(TEXT)).schema.toNullable()
    return salted.groupBy("host", "cohort").applyInArrow(_extract_cohort, schema)
