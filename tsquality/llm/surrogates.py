"""Keyed, format-preserving surrogates for PII values."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsquality.llm.person_names import LATIN, SCRIPTS, Script
from tsquality.workspace import materialize, materialize_with

_MAX_ATTEMPTS = 64

# Variable-length surrogates grow by one character or name part each time this many attempts collide.
_ATTEMPTS_PER_LENGTH = 2

_SHA256_BLOCK_BYTES = 64

# Inclusive code point ranges of common letters, for scripts without name lists.
_LETTER_RANGES = {
    "Hebrew": (0x05D0, 0x05EA),
    "Arabic": (0x0627, 0x063A),
    "Devanagari": (0x0915, 0x0939),
    "Thai": (0x0E01, 0x0E2E),
    "Hiragana": (0x304B, 0x3081),
    "Katakana": (0x30AB, 0x30E1),
    "Han": (0x4E00, 0x4E7F),
    "Hangul": (0xAC00, 0xAC7F),
}
_ALPHABETS = {script.name: script.consonants + script.vowels for script in SCRIPTS}
_ALPHABETS |= {
    name: "".join(map(chr, range(first, last + 1)))
    for name, (first, last) in _LETTER_RANGES.items()
}


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (`kind`, `value`) a unique `surrogate` that does not match any real value.

    Candidates are derived from the entity's HMAC-SHA256 under `key`. On a collision, the entity that
    sorts first keeps the candidate and the others retry. Raises RuntimeError if a format has too few
    unused values, rather than mapping two entities to the same surrogate.

    An optional `gender` column labels a mention as a "female" or "male" given name. Each entity takes
    its majority label, or null on a tie.
    """
    gender = F.col("gender") if "gender" in entities.columns else F.lit(None)
    female_margin = F.count_if(gender == "female") - F.count_if(gender == "male")
    majority_gender = F.when(female_margin > 0, "female").when(
        female_margin < 0, "male"
    )
    pending = materialize(
        entities.groupBy("kind", "value").agg(majority_gender.alias("gender"))
    )
    reserved = pending.selectExpr("value AS surrogate")
    assigned_dfs = []
    is_first = (
        F.row_number().over(
            Window.partitionBy("surrogate").orderBy(F.asc_nulls_first("kind"), "value")
        )
        == 1
    )
    for attempt in range(_MAX_ATTEMPTS):
        seeded = pending.withColumn(
            "digest",
            hmac_sha256(F.concat_ws(":", F.lit(str(attempt)), "kind", "value"), key),
        )
        candidate = _SurrogateCandidate(extra=attempt // _ATTEMPTS_PER_LENGTH).by_kind()
        candidates = seeded.select(
            "kind", "value", "gender", candidate.alias("surrogate")
        )
        flagged = candidates.unionByName(reserved, allowMissingColumns=True).withColumn(
            "granted", is_first
        )
        results, metrics = materialize_with(
            flagged.where("kind IS NOT NULL"), refused="count_if(NOT granted)"
        )
        assigned_dfs.append(
            results.where("granted").select("kind", "value", "surrogate")
        )
        if not metrics["refused"]:
            return reduce(DataFrame.union, assigned_dfs)
        pending = results.where("NOT granted")
        reserved = reserved.union(assigned_dfs[-1].select("surrogate"))
    raise RuntimeError(
        f"{metrics['refused']} values have no free surrogate of their format"
    )


def hmac_sha256(message: Column, key: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA256 of `message` under `key`."""
    padded_key = (
        key if len(key) <= _SHA256_BLOCK_BYTES else hashlib.sha256(key).digest()
    ).ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner_pad, outer_pad = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_pad, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_pad, inner_hash), 256)


@dataclass(frozen=True)
class _SurrogateCandidate:
    """Builds surrogate expressions from `kind`, `value`, `gender` and `digest`. `extra` is the added length."""

    extra: int

    def by_kind(self) -> Column:
        kind, value = F.col("kind"), F.col("value")
        return (
            F.when(kind == "name", self._name(value))
            .when(kind == "email", self._email(value))
            .when(kind == "ipv4", _generate_ipv4())
            .when(kind == "card", _generate_card_number(value))
            .when(kind == "iban", _generate_iban(value))
            .when(
                kind == "secret",
                _randomize_characters(F.concat(value, F.lit("0" * self.extra))),
            )
            .otherwise(_randomize_characters(value))
        )

    def _email(self, value: Column) -> Column:
        """Randomize an email address, preserving only its top-level domain."""
        prefix = F.concat(F.lit("x" * self.extra), F.regexp_extract(value, r"^.*\.", 0))
        return F.concat(
            _randomize_characters(prefix), F.substring_index(value, ".", -1)
        )

    def _name(self, value: Column) -> Column:
        cases = []
        for script in SCRIPTS:
            cases += [
                F.when(value.isin(*names), self._given_name(names))
                for names in (script.female, script.male)
            ]
            cases.append(
                F.when(
                    value.rlike(rf"^\p{{Is{script.name}}}"),
                    self._invented_name(value, script),
                )
            )
        return F.coalesce(*cases, self._invented_name(value, LATIN))

    def _given_name(self, names: Sequence[str]) -> Column:
        """Pick one of `names`, or concatenate two when `extra` is positive so that candidates do not run out."""
        return F.initcap(
            F.concat(*(_random_choice(names, i) for i in range(min(2, 1 + self.extra))))
        )

    def _invented_name(self, value: Column, script: Script) -> Column:
        """Generate a synthetic family name, or a given name if `gender` is set."""
        syllables = [
            consonant + vowel
            for consonant in script.consonants
            for vowel in script.vowels
        ]
        ending = _random_choice(script.endings, -1)
        if script.feminine:
            ending = F.when(
                value.rlike(script.feminine),
                _random_choice(script.feminine_endings, -1),
            ).otherwise(ending)
        for gender, endings in (
            ("female", script.female_endings),
            ("male", script.male_endings),
        ):
            ending = F.when(
                F.col("gender") == gender, _random_choice(endings, -1)
            ).otherwise(ending)
        return F.initcap(
            F.concat(
                *(_random_choice(syllables, i) for i in range(2 + self.extra)), ending
            )
        )


def _random_index(size: Column | int, salt: Column | int) -> Column:
    """Hash `digest` to an index from 1 to `size`, independently for each `salt`."""
    return (F.pmod(F.xxhash64("digest", F.lit(salt)), F.lit(size)) + 1).cast("int")


def _random_choice(words: Sequence[str], salt: int) -> Column:
    return F.split_part(
        F.lit(" ".join(words)), F.lit(" "), _random_index(len(words), salt)
    )


def _split_characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("(?s)."), 0)


def _randomize_characters(value: Column) -> Column:
    """Randomize each digit and letter, preserving case, script, hex format and punctuation."""
    is_hex = value.rlike(r"^\p{XDigit}+$")

    def randomize(character: Column, index: Column) -> Column:
        alphabet = F.when(character.rlike(r"\p{N}"), string.digits).when(
            is_hex, "abcdef"
        )
        for script, letters in _ALPHABETS.items():
            alphabet = alphabet.when(character.rlike(rf"\p{{Is{script}}}"), letters)
        alphabet = alphabet.when(
            character.rlike(r"\p{L}"), string.ascii_lowercase
        ).otherwise(character)
        replacement = F.substr(
            alphabet, _random_index(F.length(alphabet), index), F.lit(1)
        )
        return F.when(character.rlike(r"\p{Lu}"), F.upper(replacement)).otherwise(
            replacement
        )

    return F.array_join(F.transform(_split_characters(value), randomize), "")


def _generate_ipv4() -> Column:
    """Generate an IPv4 address below the multicast range."""
    octets = (_random_index(223 if i == 0 else 254, i).cast("string") for i in range(4))
    return F.concat_ws(".", *octets)


def _generate_card_number(value: Column) -> Column:
    """Generate a card number with the same first digit (the card network) and a valid Luhn check digit."""
    payload = F.concat(
        F.left(value, F.lit(1)), _randomize_characters(F.substr(value, F.lit(3)))
    )
    products = F.transform(
        F.reverse(_split_characters(payload)),
        lambda digit, i: digit.cast("int") * (2 - i % 2),
    )
    checksum = F.aggregate(
        products,
        F.lit(0),
        lambda acc, product: acc + product - 9 * (product > 9).cast("int"),
    )
    return F.concat(payload, F.pmod(-checksum, F.lit(10)).cast("string"))


def _generate_iban(value: Column) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country = F.left(value, F.lit(2))
    account = _randomize_characters(F.substr(value, F.lit(5)))
    numbers = F.transform(
        _split_characters(F.concat(account, country)),
        lambda char: F.conv(char, 36, 10).cast("int"),
    )
    remainder = F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, number: (acc * F.when(number > 9, 100).otherwise(10) + number) % 97,
    )
    return F.concat(
        country, F.lpad((98 - remainder * 100 % 97).cast("string"), 2, "0"), account
    )
