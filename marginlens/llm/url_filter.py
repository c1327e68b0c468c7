"""Allow or block pages using wildcard rules on the URL host and path."""

import string
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, translate

from marginlens.llm import batches
from marginlens.llm.globs import GlobAutomaton

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`.

    Both parts may contain `GlobAutomaton` wildcards. Unlike `/`, an empty path also matches a
    URL that has no path.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")
        if "/" in self.host or "**" in self.host or self.path[:1] not in ("", "/"):
            raise ValueError(
                f"{self.host!r} and {self.path!r} are not a host and a path"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> list[str]:
        """Return globs over the concatenated host and path. The rule applies if any one matches."""
        host = self.host.encode().lower().decode()
        paths = [f"{self.path}**"] if self.path else ["", "/**"]
        return [subdomains + host + path for subdomains in ("", "*.") for path in paths]


def apply_url_rules(
    pages: DataFrame, rules: Iterable[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its best matching `rule` and its `verdict`.

    The host runs from the first `://` to a `/`, `?`, `#` or the end, with A-Z lower-cased; the
    path from there to a `?`, `#` or the end. Both are empty for a null URL or one without `://`.
    The longest matching rule takes precedence; ties go to block rules, then to the first by name.
    If no rule matches, `rule` is null and the verdict is `default`. URLs may be of any length.

    No shuffle is required. Duplicate rows are evaluated independently, and empty input gives empty
    output. Other columns pass through unless their names collide with an output column.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_per_glob = [rule for rule in sorted_rules for _ in rule.globs()]
    automaton = GlobAutomaton([glob for rule in sorted_rules for glob in rule.globs()])
    rule_names = pa.array([None, *(rule.name for rule in rule_per_glob)], pa.string())
    verdicts = pa.array([default, *(rule.verdict for rule in rule_per_glob)])

    def match_rules(canonical_urls: pa.Array) -> batches.Columns:
        match_indices = automaton.first_match(canonical_urls) + 1
        return [rule_names.take(match_indices), verdicts.take(match_indices)]

    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.withColumns({"host": host, "path": path})
    canonical = concat("host", "path")
    return batches.with_computed_columns(
        parsed, canonical, match_rules, "rule string, verdict string"
    )
