"""Strict dotted IPv4 text to a 32-bit address number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four '.'-separated groups of 1 to 3 decimal digits, nothing else.
DOTTED_IPV4 = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"

MAX_ADDRESS = 4294967295  # 2**32 - 1
BLOCK_BITS = 16           # the widest blocks of addresses, /16


def ipv4_number(text: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for valid dotted IPv4 text, else NULL."""
    parts = F.split(text, r"\.")
    octets = [parts.getItem(i).try_cast("long") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    number = (octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3])
    return F.when(text.rlike(DOTTED_IPV4) & in_range, number)


def address_block(number: Column, bits: int = BLOCK_BITS) -> Column:
    """The block of 2**bits addresses that holds an address number."""
    return F.shiftright(number, bits)
