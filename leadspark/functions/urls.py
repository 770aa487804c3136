"""Canonical URLs as staged column expressions.

A canonical URL is the join key for pages, links and redirects. It is built with
built-in functions only, so it stays inside whole-stage code generation:

1. trim, and resolve against a base URL when one is given (RFC 3986 merge, dot
   segments removed);
2. reject empty values and ``mailto:``, ``tel:``, ``javascript:`` and ``data:``;
3. prefix ``https://`` when ``://`` occurs nowhere; require http or https and a host;
4. lowercase the host and drop one leading ``www.``; reject a bad port, drop port 0
   and the scheme's default port;
5. drop tracking query keys, decode the rest and re-encode them as HTML forms do,
   keeping order, repeats and blank values;
6. drop trailing slashes of the path, the fragment and any user info.

Every rejection gives ``''``. The work is split into projections with temporary
columns so that each intermediate value is computed once per row.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Query keys removed from canonical URLs (compared in lower case), and the prefix of
# campaign keys removed as well.
TRACKING_KEYS = ["gclid", "fbclid", "msclkid", "ref", "source"]
TRACKING_PREFIX = "utm_"

# Characters Python's str.strip() treats as white space beyond \s.
_WS = r"[\s\x1c-\x1f]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"
_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"
_REJECTED = r"(?i)^(mailto|tel|javascript|data):"

_counter = itertools.count()


def _tmp(prefix: str) -> str:
    return f"__{prefix}{next(_counter)}"


def strip_ws(c: Column) -> Column:
    """Trim white space the way Python's ``str.strip()`` does (tabs and newlines too)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def _clean_for_split(c: Column) -> Column:
    # URL splitting drops leading control characters and spaces and removes every
    # tab, CR and LF inside the value.
    return F.regexp_replace(F.regexp_replace(c, r"^[\x00-\x20]+", ""), r"[\t\r\n]", "")


def form_encode(c: Column) -> Column:
    """Encode a value as HTML forms do: letters, digits and ``_.-~`` kept, space as
    ``+`` and everything else as ``%XX`` of its UTF-8 bytes."""
    return F.replace(F.replace(F.url_encode(c), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def form_decode(c: Column) -> Column:
    """Decode a form value: ``+`` is a space and ``%XX`` a byte; a stray ``%`` stays."""
    fixed = F.regexp_replace(c, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.coalesce(F.try_url_decode(fixed), c)


def _pairs(query: Column, keep_blank: bool) -> Column:
    parts = F.filter(F.split(query, "&", -1), lambda p: p != "")
    pairs = F.transform(
        parts,
        lambda p: F.struct(
            form_decode(F.substring_index(p, "=", 1)).alias("k"),
            F.when(F.instr(p, "=") > 0, form_decode(F.substring(p, F.instr(p, "=") + 1, 1 << 30)))
            .otherwise(F.lit(None).cast("string"))
            .alias("v"),
        ),
    )
    if keep_blank:
        return F.transform(pairs, lambda kv: F.struct(kv["k"].alias("k"), F.coalesce(kv["v"], F.lit("")).alias("v")))
    return F.filter(pairs, lambda kv: kv["v"].isNotNull() & (kv["v"] != ""))


def encode_pairs(pairs: Column) -> Column:
    """Join (k, v) structs back into a form-encoded query string."""
    return F.array_join(F.transform(pairs, lambda kv: F.concat(form_encode(kv["k"]), F.lit("="), form_encode(kv["v"]))), "&")




# One pass of URL splitting (RFC 3986, appendix B): scheme, '//' and network location,
# path, '?' and query, '#' and fragment.
_SPLIT = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$"


def split_url(df: DataFrame, src: str, prefix: str) -> DataFrame:
    """Add ``{prefix}scheme``, ``netloc``, ``path``, ``query`` and ``fragment`` of a URL
    string (already trimmed), the way URL splitting reads it: the scheme is lowered,
    the network location is present only after ``//``, the fragment only after ``#``,
    the query is ``''`` when absent."""
    s = _tmp("s")
    df = df.withColumn(s, _clean_for_split(F.col(src)))
    c = F.col(s)
    net = F.regexp_extract(c, _SPLIT, 2)
    query = F.regexp_extract(c, _SPLIT, 4)
    frag = F.regexp_extract(c, _SPLIT, 5)
    df = df.withColumns(
        {
            prefix + "scheme": F.lower(F.regexp_extract(c, _SPLIT, 1)),
            prefix + "netloc": F.when(net.startswith("//"), F.substring(net, 3, 1 << 30)),
            prefix + "path": F.regexp_extract(c, _SPLIT, 3),
            prefix + "query": F.when(query != "", F.substring(query, 2, 1 << 30)).otherwise(F.lit("")),
            prefix + "fragment": F.when(frag != "", F.substring(frag, 2, 1 << 30)),
        }
    )
    return df.drop(s)


def _remove_dot_segments(segs: Column) -> Column:
    resolved = F.aggregate(
        segs,
        F.array().cast("array<string>"),
        lambda acc, seg: F.when(seg == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .when(seg == ".", acc)
        .otherwise(F.concat(acc, F.array(seg))),
    )
    last = F.element_at(segs, -1)
    resolved = F.when(last.isin(".", ".."), F.concat(resolved, F.array(F.lit("")))).otherwise(resolved)
    joined = F.array_join(resolved, "/")
    return F.when(joined == "", F.lit("/")).otherwise(joined)


def resolve(df: DataFrame, ref: str, base: str, out: str) -> DataFrame:
    """Add ``out``: ``ref`` resolved against the absolute URL in ``base``.

    References with a scheme of their own stay as they are; ``//host`` takes the
    base's scheme; ``?q`` and ``#f`` keep the base path; other paths are merged with
    the base directory and lose ``.`` and ``..`` segments. A null or empty base leaves
    ``ref`` unchanged, and an empty ``ref`` gives the base.
    """
    b = _tmp("b")
    rr = _tmp("ref")
    df = split_url(df.withColumn(b, F.coalesce(F.col(base), F.lit(""))), b, b + "_")
    df = df.withColumn(rr, F.col(ref))
    df = split_url(df, rr, rr + "_")
    ref_c = F.col(rr)
    bscheme, bnet, bpath, bquery = (F.col(f"{b}_{k}") for k in ("scheme", "netloc", "path", "query"))
    rpath, rquery, rfrag = (F.col(f"{rr}_{k}") for k in ("path", "query", "fragment"))
    base_parts = F.split(bpath, "/", -1)
    base_dir = F.when(F.element_at(base_parts, -1) != "", F.slice(base_parts, 1, F.greatest(F.size(base_parts) - 1, F.lit(0)))).otherwise(base_parts)
    merged = F.concat(base_dir, F.split(rpath, "/", -1))
    n = F.size(merged)
    merged = F.when(
        n >= 2,
        F.concat(F.slice(merged, 1, 1), F.filter(F.slice(merged, 2, F.greatest(n - 2, F.lit(0))), lambda x: x != ""), F.slice(merged, n, 1)),
    ).otherwise(merged)
    segs = F.when(rpath.startswith("/"), F.split(rpath, "/", -1)).otherwise(merged)
    new_path = _remove_dot_segments(segs)
    new_path = F.when(new_path.startswith("/"), new_path).otherwise(F.concat(F.lit("/"), new_path))
    path = F.when(rpath == "", bpath).otherwise(new_path)
    query = F.when((rpath == "") & (rquery == ""), bquery).otherwise(rquery)
    prefix = F.concat(bscheme, F.lit("://"), F.coalesce(bnet, F.lit("")))
    joined = F.concat(
        prefix,
        path,
        F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")),
        F.when(rfrag.isNotNull() & (rfrag != ""), F.concat(F.lit("#"), rfrag)).otherwise(F.lit("")),
    )
    has_scheme = F.col(f"{rr}_scheme") != ""
    result = (
        F.when((F.col(b) == "") | (bscheme == "") | bnet.isNull(), ref_c)
        .when(ref_c == "", F.col(b))
        .when(has_scheme, ref_c)
        .when(ref_c.startswith("//"), F.concat(bscheme, F.lit(":"), ref_c))
        .otherwise(joined)
    )
    df = df.withColumn(out, result)
    drop = [c for c in df.columns if c.startswith(b) or c.startswith(rr)]
    return pin(df.drop(*drop), [out])


def canonicalize(df: DataFrame, src: str, out: str, base: str | None = None, host_out: str | None = None) -> DataFrame:
    """Add ``out``, the canonical form of URL column ``src`` (``''`` when rejected).

    With ``base`` the value is first resolved against that column. With ``host_out``
    the canonical host (lowercase, without ``www.``, ``''`` when rejected) is kept too.
    Each stage is one projection, so plans stay small however often this is applied.
    """
    t = _tmp("c")
    df = df.withColumn(t, strip_ws(F.coalesce(F.col(src), F.lit(""))))
    if base is not None:
        df = resolve(df, t, base, t)
    v = F.col(t)
    df = df.withColumn(
        t,
        F.when((v == "") | v.rlike(_REJECTED), F.lit(None).cast("string"))
        .when(F.instr(v, "://") == 0, F.concat(F.lit("https://"), v))
        .otherwise(v),
    )
    p = t + "_"
    df = split_url(df, t, p)
    netloc = F.coalesce(F.col(p + "netloc"), F.lit(""))
    hostinfo = F.substring_index(netloc, "@", -1)
    bracketed = F.instr(hostinfo, "[") > 0
    hostname = F.when(bracketed, F.regexp_extract(hostinfo, r"\[([^\]]*)", 1)).otherwise(F.substring_index(hostinfo, ":", 1))
    port = F.when(bracketed, F.regexp_extract(hostinfo, r"^[^\[]*\[[^\]]*\][^:]*:(.*)$", 1)).otherwise(
        F.when(F.instr(hostinfo, ":") > 0, F.substring(hostinfo, F.instr(hostinfo, ":") + 1, 1 << 30)).otherwise(F.lit(""))
    )
    bad_brackets = (F.instr(netloc, "[") > 0) != (F.instr(netloc, "]") > 0)
    df = df.withColumns({p + "host": F.lower(hostname), p + "port": port, p + "bad": bad_brackets})
    host = F.col(p + "host")
    port = F.col(p + "port")
    digits = F.regexp_replace(port, "^0+(?=.)", "")
    port_ok = (port == "") | (port.rlike("^[0-9]+$") & (F.length(digits) <= 5) & (digits.try_cast("int") <= 65535))
    port_num = F.when(port != "", digits.try_cast("int"))
    scheme = F.col(p + "scheme")
    default = ((scheme == "http") & (port_num == 80)) | ((scheme == "https") & (port_num == 443))
    port_out = F.when(port_num.isNull() | (port_num == 0) | default, F.lit("")).otherwise(F.concat(F.lit(":"), port_num.cast("string")))
    valid = F.col(t).isNotNull() & scheme.isin("http", "https") & F.col(p + "netloc").isNotNull() & (host != "") & ~F.col(p + "bad") & port_ok
    pairs = _pairs(F.col(p + "query"), keep_blank=True)
    kept = F.filter(pairs, lambda kv: ~F.lower(kv["k"]).isin(*TRACKING_KEYS) & ~F.lower(kv["k"]).startswith(TRACKING_PREFIX))
    df = df.withColumns(
        {
            p + "valid": F.coalesce(valid, F.lit(False)),
            p + "h": F.when(host.startswith("www."), F.substring(host, 5, 1 << 30)).otherwise(host),
            p + "po": port_out,
            p + "q": encode_pairs(kept),
        }
    )
    query = F.col(p + "q")
    path = F.regexp_replace(F.col(p + "path"), "/+$", "")
    canon = F.concat(
        scheme,
        F.lit("://"),
        F.col(p + "h"),
        F.col(p + "po"),
        path,
        F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")),
    )
    outputs = {out: F.when(F.col(p + "valid"), canon).otherwise(F.lit(""))}
    if host_out:
        outputs[host_out] = F.when(F.col(p + "valid"), F.col(p + "h")).otherwise(F.lit(""))
    df = df.withColumns(outputs)
    df = df.drop(*[c for c in df.columns if c.startswith(t)])
    return pin(df, list(outputs))


def pin(df: DataFrame, names: list[str]) -> DataFrame:
    """Compute columns ``names`` once, as one generated row per input row.

    Later steps see them as plain columns: the optimizer neither inlines their
    expressions into each use nor traces join keys back through them, which keeps plans
    over long chains of derived URL and host columns small.
    """
    others = [c for c in df.columns if c not in names]
    return df.select(*others, F.inline(F.array(F.struct(*[F.col(c) for c in names]))))


def canonical_host(canonical_url: Column) -> Column:
    """Host of a canonical URL (IPv6 literals come back without brackets)."""
    rest = F.substring_index(canonical_url, "://", -1)
    netloc = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.regexp_replace(netloc, r":[0-9]+$", "")


def homepage(canonical_url: Column) -> Column:
    """Scheme, host and port of a canonical URL; ``''`` stays ``''``."""
    return F.regexp_extract(canonical_url, r"^([a-z]+://[^/?#]*)", 1)


def numbered_url(url: Column, page_no: Column, keep_blank: bool = False) -> Column:
    """``url`` with ``page=page_no`` as its last query parameter.

    Keeps scheme (lowered), network location and path, drops the fragment, keeps
    other parameters in order without any ``page`` key (nor, unless ``keep_blank``,
    blank values), and form-encodes them.
    """
    s = _clean_for_split(url)
    scheme = F.regexp_extract(s, _SCHEME, 1)
    rest = F.when(scheme != "", F.substring(s, F.length(scheme) + 2, 1 << 30)).otherwise(s)
    has_net = rest.startswith("//")
    netloc = F.regexp_extract(rest, r"^//([^/?#]*)", 1)
    tail = F.when(has_net, F.substring(rest, F.length(netloc) + 3, 1 << 30)).otherwise(rest)
    before_frag = F.substring_index(tail, "#", 1)
    path = F.substring_index(before_frag, "?", 1)
    query = F.when(F.instr(before_frag, "?") > 0, F.substring(before_frag, F.instr(before_frag, "?") + 1, 1 << 30)).otherwise(F.lit(""))
    pairs = F.filter(_pairs(query, keep_blank=keep_blank), lambda kv: F.lower(kv["k"]) != "page")
    pairs = F.concat(pairs, F.array(F.struct(F.lit("page").alias("k"), page_no.cast("string").alias("v"))))
    head = F.when(scheme != "", F.concat(F.lower(scheme), F.lit(":"))).otherwise(F.lit(""))
    net = F.when(has_net, F.concat(F.lit("//"), netloc)).otherwise(F.lit(""))
    path = F.when(has_net & (path != "") & ~path.startswith("/"), F.concat(F.lit("/"), path)).otherwise(path)
    return F.concat(head, net, path, F.lit("?"), encode_pairs(pairs))


def page_param(url: Column) -> Column:
    """The first numeric ``page`` query value of a URL (any key case), else null."""
    before_frag = F.substring_index(F.substring_index(url, "#", 1), "://", -1)
    query = F.when(F.instr(before_frag, "?") > 0, F.substring(before_frag, F.instr(before_frag, "?") + 1, 1 << 30)).otherwise(F.lit(""))
    pairs = _pairs(query, keep_blank=False)
    pages = F.filter(pairs, lambda kv: (F.lower(kv["k"]) == "page") & kv["v"].rlike("^[0-9]+$"))
    return F.try_element_at(pages, F.lit(1))["v"].cast("decimal(38,0)")
