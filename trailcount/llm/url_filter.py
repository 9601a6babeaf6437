"""URL rules that follow a page to its other addresses.

A rule allows or blocks a host with its subdomains, below a path. Blocked pages are also reached through
other addresses: redirects, and pages that name a canonical address. These links join addresses
to components, however long a chain is; if a rule blocks any address of a component, the whole component is
blocked. An address that a rule explicitly allows stays allowed.

Pages are read once. What follows works on 16-byte names of addresses and of these only on the linked ones.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcount.llm.components import connected_components
from trailcount.llm.tables import KeyFilter, join_counted, saved

_ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)([^#]*)")
_TAG = re.compile(r"<(?:link|meta)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"([a-zA-Z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
_REFRESH = re.compile(r"^\s*[\d.]*\s*[;,]\s*url\s*=\s*[\"']?([^\"']*)", re.IGNORECASE)
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


class Rule(NamedTuple):
    """Allow or block the pages of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


class Rules:
    """Rules by host, so that an address is only compared with those of its own domains."""

    def __init__(self, rules: list[Rule]):
        self._by_host: dict[str, list[Rule]] = {}
        for rule in rules:
            self._by_host.setdefault(rule.host, []).append(rule)

    def of(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits."""
        found, at = [], 0
        while at >= 0:
            found += [r for r in self._by_host.get(host[at:], ()) if path.startswith(r.path)]
            at = host.find(".", at) + 1 or -1
        return max(found, key=lambda r: len(r.name), default=None)


def address(url: str | None) -> tuple[str, str, bytes | None]:
    """Host in lower case, path, and a name of the address without its scheme and fragment.

    All are empty, and the name None, without a ``://``.
    """
    found = _ADDRESS.search(url or "")
    if not found:
        return "", "", None
    host, path, query = found.groups()
    host = host.translate(_LOWER)
    whole = f"{host}{path}{query}".encode("utf-8", "surrogatepass")
    return host, path, hashlib.blake2b(whole, digest_size=16).digest()


def other_addresses(url: str, html: str | None) -> list[str]:
    """Where a page redirects to, and the canonical address that it names."""
    found = []
    for tag in _TAG.findall(html or ""):
        held = {name.lower(): unescape(a or b or c) for name, a, b, c in _ATTRIBUTE.findall(tag)}
        target = None
        if "canonical" in held.get("rel", "").lower().split():
            target = held.get("href")
        elif held.get("http-equiv", "").lower() == "refresh":
            refresh = _REFRESH.match(held.get("content", ""))
            target = refresh and refresh[1]
        if target:
            try:
                found.append(urljoin(url, target.strip()))
            except ValueError:  # a malformed address leads nowhere
                continue
    return found


def _read(pages: DataFrame, rules: list[Rule], row_id: str, url: str, html: str) -> DataFrame:
    """(id, host, path, node, rule, verdict, links): each page with its own rule and its links' targets."""
    rows = pages.select(F.col(row_id).alias("id"), F.col(url).cast("string").alias("url"),
                        F.col(html).cast("string").alias("html"))
    link = pa.struct([("node", pa.binary()), ("blocked", pa.bool_())])
    types = [pa.string(), pa.string(), pa.binary(), pa.string(), pa.string(), pa.list_(link)]
    names = ["host", "path", "node", "rule", "verdict", "links"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Rules(rules)
        for batch in batches:
            found = []
            for own, text in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist(), strict=True):
                host, path, node = address(own)
                rule, links = known.of(host, path), []
                for to_host, to_path, to_node in map(address, other_addresses(own, text) if node else []):
                    if to_node not in (None, node):
                        fits = known.of(to_host, to_path)
                        links.append({"node": to_node, "blocked": bool(fits) and fits.verdict == "block"})
                found.append((host, path, node, rule and rule.name, rule and rule.verdict, links))
            columns = zip(*found, strict=True) if found else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=["id", *names])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(read, f"id {id_type}, host string, path string, node binary, rule string, verdict string, "
                                 "links array<struct<node:binary,blocked:boolean>>")


def blocked_aliases(read: DataFrame) -> DataFrame:
    """(node): every address in a component with a blocked one."""
    links = saved(read.where(F.size("links") > 0).select(
        "node", (F.coalesce("verdict", F.lit("")) == "block").alias("blocked"), F.explode("links").alias("link")),
        "address-links")
    blocked = links.where("blocked").select("node").union(links.where("link.blocked").select("link.node")).distinct()
    members = connected_components(links.select("node", F.col("link.node").alias("target")))
    members = saved(members.join(blocked.withColumn("blocked", F.lit(1)), "node", "left"), "address-components")
    bad = members.groupBy("component").agg(F.count("*").alias("n"), F.max("blocked").alias("blocked")).where("blocked = 1")
    return saved(join_counted(members.select("node", "component"), bad.select("component", "n"), ["component"],
                              members.count()).select("node"), "blocked-aliases")


def judge(pages: DataFrame, rules: list[Rule], row_id: str = "page_id", url: str = "url",
          html: str = "html") -> DataFrame:
    """Every page's ``host``, ``path``, ``rule`` (the longest that fits, or null) and ``verdict``.

    The verdict is the rule's. Without a rule it is ``block`` if the page's address is linked, over any number of redirects
    and canonical addresses, with one that a rule blocks; otherwise ``allow``. Missing urls and those
    without ``://`` have an empty host and path, fit no rule and are allowed. Repeated rows are judged each; missing html
    has no links. ``rules`` is a list of the caller's, so it fits any task.
    """
    read = saved(_read(pages, rules, row_id, url, html), "page-addresses")
    aliases = blocked_aliases(read)
    read = read.drop("links")
    settled = read.where("verdict is not null or node is null")
    open_, others = KeyFilter(aliases, "node").split(read.where("verdict is null and node is not null"), F.col("node"))
    # Every address with its number of pages, so that one with very many is not dealt to one task.
    hits = saved(open_.groupBy("node").agg(F.count("*").alias("n")).join(
        aliases.withColumn("found", F.lit("block")), "node", "left"), "alias-verdicts")
    n_open = hits.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found = join_counted(open_, hits, ["node"], n_open).withColumn("verdict", F.col("found"))
    columns = [F.col("id").alias(row_id), "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")]
    return found.select(*columns).unionByName(settled.select(*columns)).unionByName(others.select(*columns))
