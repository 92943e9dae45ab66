"""URL expressions: path, host and link resolution, as pure string rules.

They work on any string, including URLs with spaces that a strict parser
rejects, and never fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoefslag.functions.text import col

SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def _after_scheme(c: Column) -> Column:
    return F.regexp_replace(c, SCHEME, "")


def url_path(c: Column | str) -> Column:
    """Path of a URL: after the scheme and authority, before '?' or '#'."""
    rest = _after_scheme(col(c))
    return F.when(rest.startswith("//"), F.regexp_extract(rest, r"^//[^/?#]*([^?#]*)", 1)) \
        .otherwise(F.regexp_extract(rest, r"^([^?#]*)", 1))


def url_host(c: Column | str) -> Column:
    """Lower-cased host of a URL (no user or port), or '' without authority."""
    rest = _after_scheme(col(c))
    return F.when(rest.startswith("//"),
                  F.lower(F.regexp_extract(rest, r"^//(?:[^@/?#]*@)?(\[[^\]]*\]|[^:/?#]*)", 1))) \
        .otherwise(F.lit(""))


def origin(base: str) -> str:
    """'scheme://host' of a base URL given as text."""
    scheme, _, rest = base.partition("://")
    return f"{scheme}://{rest.split('/', 1)[0].split('?', 1)[0]}"


def without_dots(url: Column) -> Column:
    """A URL with '.' and '..' in its path resolved as browsers do; '..' at the
    root stays at the root."""
    parts = [F.regexp_extract(url, r"^((?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?)([^?#]*)(.*)$", i) for i in (1, 2, 3)]

    def step(done: Column, part: Column) -> Column:
        return F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))) \
            .when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    # A path that ends in a dot segment names a folder.
    path = F.split(F.regexp_replace(parts[1], r"/(\.\.?)$", "/$1/"), "/")
    clean = F.aggregate(F.slice(path, 2, F.size(path)), F.array(F.lit("")), step)
    return F.when(parts[1].rlike(r"^/(.*/)?\.\.?(/|$)"), F.concat(parts[0], F.array_join(clean, "/"), parts[2])).otherwise(url)


def resolve_href(href: Column | str, base: str) -> Column:
    """Resolve a link against ``base``: absolute links stay, '//host/..' takes
    the base's scheme, '/path' its origin, and other relative links are read
    as relative to the base's root. Dot segments are resolved."""
    h = col(href)
    scheme = base.split("://", 1)[0]
    return (F.when(h.rlike(SCHEME), h)
            .when(h.startswith("//"), without_dots(F.concat(F.lit(scheme + ":"), h)))
            .when(h.startswith("/"), without_dots(F.concat(F.lit(origin(base)), h)))
            .otherwise(without_dots(F.concat(F.lit(origin(base) + "/"), h))))


def resolve_rooted(href: Column | str, base: str) -> Column:
    """Resolve only links starting with '/' (rooted or protocol-relative);
    any other href stays as written."""
    h = col(href)
    return F.when(h.startswith("/"), resolve_href(h, base)).otherwise(h)
