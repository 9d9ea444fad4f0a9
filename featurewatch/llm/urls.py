"""Column expressions for parsing URLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, substring_index, when

from featurewatch.llm.expressions import ascii_lower, null_to_empty

# Common multi-label public suffixes, under which unrelated owners register domains directly.
PUBLIC_SUFFIXES = """
    co.uk org.uk ac.uk gov.uk com.au net.au org.au co.nz co.jp ne.jp co.kr co.in co.za
    com.br org.br gov.br com.ar com.mx com.cn com.tw com.tr github.io blogspot.com
""".split()


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL has no ``://``.
    """
    return ascii_lower(regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host, since they do not identify a different site."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def domain_and_suffix(
    host: Column, public_suffixes: Sequence[str]
) -> tuple[Column, Column]:
    """Return a host's registered domain and public suffix. An IP address is returned as is, with an empty suffix."""
    suffix = substring_index(host, ".", -1)
    domain = substring_index(host, ".", -2)
    for n_labels in sorted({s.count(".") + 1 for s in public_suffixes}):
        candidate = substring_index(host, ".", -n_labels)
        is_public_suffix = candidate.isin(
            [s for s in public_suffixes if s.count(".") + 1 == n_labels]
        )
        suffix = when(is_public_suffix, candidate).otherwise(suffix)
        domain = when(
            is_public_suffix, substring_index(host, ".", -n_labels - 1)
        ).otherwise(domain)
    is_ip_address = host.rlike(r"^(\[.*\]|[0-9.]+)\z")
    return when(is_ip_address, host).otherwise(domain), when(
        is_ip_address, ""
    ).otherwise(suffix)
