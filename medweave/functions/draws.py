"""Deterministic random values for synthetic data."""

import string
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Syllables used to build synthetic names.
_SYLLABLES = "ba bel cor da den fi gal ha jo kin la lor mi nel or pa quin ra sel ta ul ven wi zo".split()
_BASE_26_DIGITS = (string.digits + string.ascii_uppercase)[:26]
_SECONDS_PER_DAY = 86_400


def cycle(values: Sequence[str], index: Column) -> Column:
    """Return the element of ``values`` at ``index`` modulo its length. Negative indices also wrap around."""
    return F.lit(list(values))[F.pmod(index, F.lit(len(values))).cast("int")]


class DeterministicRandom:
    """Generates random values that depend only on the seed, row ID and field name.

    Unlike ``rand(seed)``, the values are stable across repartitioning and task retries.
    """

    def __init__(self, seed: int, *row_id: Column):
        self._seed = seed
        self._row_id = [part.cast("long") for part in row_id]

    def below(self, field: str, bound: int | Column) -> Column:
        """Generate an integer in the range ``[0, bound)``."""
        return F.pmod(
            F.xxhash64(F.lit(f"{self._seed}:{field}"), *self._row_id), F.lit(bound)
        )

    def hex_digits(self, field: str) -> Column:
        """Generate 32 lowercase hex digits."""
        return F.md5(F.concat_ws(":", F.lit(f"{self._seed}:{field}"), *self._row_id))

    def letters(self, field: str, length: int) -> Column:
        """Generate a string of ``length`` lowercase letters. ``length`` must not exceed 13."""
        digits = F.lpad(
            F.conv(self.below(field, 26**length).cast("string"), 10, 26), length, "0"
        )
        return F.translate(digits, _BASE_26_DIGITS, string.ascii_lowercase)

    def person_name(self, field: str) -> Column:
        """Generate a synthetic name in DICOM's ``Family^Given`` format."""
        syllables = F.split(F.lit(" ".join(_SYLLABLES)), " ")
        name_parts = [
            syllables[self.below(f"{field}:{n}", len(_SYLLABLES)).cast("int")]
            for n in range(5)
        ]
        return F.concat_ws(
            "^",
            F.initcap(F.concat(*name_parts[:3])),
            F.initcap(F.concat(*name_parts[3:])),
        )

    def day(
        self, field: str, start_date: date | Column, end_date: date | Column
    ) -> Column:
        """Generate a YYYYMMDD date between ``start_date`` and ``end_date``, inclusive."""
        offset = self.below(field, F.datediff(F.lit(end_date), F.lit(start_date)) + 1)
        return F.replace(
            F.date_add(F.lit(start_date), offset.cast("int")).cast("string"), F.lit("-")
        )

    def birth_day(self, field: str, min_age: int, max_age: int, as_of: date) -> Column:
        """Generate a birth date for a person aged between ``min_age`` and ``max_age`` on ``as_of``."""
        start_date, end_date = (
            F.add_months(F.lit(as_of), -12 * age) for age in (max_age, min_age)
        )
        return self.day(field, start_date, end_date)

    def time_of_day(self, field: str) -> Column:
        """Generate a time of day with second precision, formatted as HHMMSS.000000."""
        second_of_day = self.below(field, _SECONDS_PER_DAY)
        hour = F.floor(second_of_day / 3600)
        minute = F.floor(second_of_day / 60) % 60
        return F.format_string("%02d%02d%02d.000000", hour, minute, second_of_day % 60)
