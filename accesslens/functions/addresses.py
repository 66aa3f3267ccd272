"""Client addresses: one text for every spelling of an address, and masked addresses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number from 0 to 255 without leading zeros.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = r"\.".join([_OCTET] * 4) + r"\z"
KEPT_GROUPS = 3


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _with_hex_tail(text: Column) -> Column:
    """The text with an IPv4 address at its end written as two hexadecimal groups."""
    def pair(first: int) -> Column:
        high, low = (F.regexp_extract(text, "^.*:" + _IPV4, i).try_cast("int") for i in (first, first + 1))
        return F.lower(F.hex(high * 256 + low))

    head = F.regexp_replace(text, r"[^:]*\z", "")
    return F.when(text.rlike("^.*:" + _IPV4), F.concat(head, pair(1), F.lit(":"), pair(3))).otherwise(text)


def _filled_up(halves: Column) -> Column:
    """The eight groups of an address split at its '::'; NULL if there are more or fewer."""
    def groups(half: Column) -> Column:
        return F.when((half == "") | half.isNull(), F.array().cast("array<string>")).otherwise(F.split(half, ":"))

    def whole(sides: Column) -> Column:
        left, right = sides["left"], sides["right"]
        missing = 8 - F.size(left) - F.size(right)
        complete = F.when(F.size(halves) == 1, missing == 0).otherwise((F.size(halves) == 2) & (missing > 0))
        return F.when(complete, F.concat(left, F.array_repeat(F.lit("0"), missing), right))

    return _bound(F.struct(groups(F.get(halves, F.lit(0))).alias("left"), groups(F.get(halves, F.lit(1))).alias("right")),
                  whole)


def ipv6_groups(address: Column) -> Column:
    """The eight groups of an IPv6 address, lower-case and without leading zeros; NULL for any other text."""
    def short(groups: Column) -> Column:
        valid = F.forall(groups, lambda g: g.rlike(r"^[0-9a-f]{1,4}\z"))
        return F.when(valid, F.transform(groups, lambda g: F.regexp_replace(g, "^0+(?=.)", "")))

    halves = F.split(_bound(F.lower(address), _with_hex_tail), "::")
    return F.when(address.contains(":"), _bound(_bound(halves, _filled_up), short))


def same_address(address: Column) -> Column:
    """A text that is equal for all spellings of an IPv6 address; other texts stay as they are."""
    return F.coalesce(F.array_join(ipv6_groups(address), ":"), address)


def masked_address(address: Column) -> Column:
    """The network that an address belongs to.

    An IPv4 address gets 0 as its last number, of an IPv6 address the first 48
    bits are kept, and any other text becomes empty. A masked address stays
    the same when it is masked again.
    """
    network = F.concat(F.array_join(F.slice(ipv6_groups(address), 1, KEPT_GROUPS), ":"), F.lit("::"))
    return (F.when(address.rlike("^" + _IPV4), F.regexp_replace(address, r"[0-9]+\z", "0"))
            .otherwise(F.coalesce(network, F.lit(""))))
