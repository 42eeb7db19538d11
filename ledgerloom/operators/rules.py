"""Prioritized business rules, evaluated as native expressions in the same pass that reads the lines.

A rule matches a line if all its non-null conditions hold, with the line's nulls treated as empty strings.
The matching rule with the lowest `rule_id` has the highest priority and determines the result.

A `CASE` with one branch per rule compiles to a method too large for the JIT compiler and runs several
times slower. Each rule is therefore assigned a bit: every code of a line is looked up once to get a
bitmask of the rules that accept it, the masks are ANDed, and the highest set bit is the first match.

Organizational codes have low cardinality, so their masks are literals in the query plan. A rule may list
any number of customers or profit centres, so those lists stay on the executors and their masks are joined.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr

from ledgerloom.functions.codes import sql_constant, sql_literal

# Number of rules per bigint word, stored in bits 62 down to 1.
RULES_PER_WORD = 62

# Maps each list-valued condition to the line column whose value must be in the list.
LIST_CONDITIONS = {
    "companies": "company",
    "channels": "channel",
    "divisions": "division",
    "customers": "customer",
    "profit_centers": "profit_center",
    "sales_offices": "sales_office",
}

# List conditions resolved by a join, which adds their bitmasks to each line as the map column `<code>_rules`.
JOINED_LIST_CONDITIONS = ("customers", "profit_centers")

# Maps each single-valued condition to its SQL predicate template.
PREDICATE_TEMPLATES = {
    "except_company": "{company} != {value}",
    "customer_prefix": "startswith({customer}, {value})",
    "material_prefix": "startswith({material}, {value})",
    "customer_region": "array_contains(customer_regions, {value})",
}

CONDITION_COLUMNS = (*LIST_CONDITIONS.values(), "material")

# Segment rules are evaluated against the codes restated by the unit rules.
RESTATED_CODE_COLUMNS = {
    "company": "new_company",
    "channel": "new_channel",
    "division": "new_division",
}


@dataclass(frozen=True)
class RuleSet:
    """Rules in priority order. `renamed` maps a condition column to the column to evaluate instead.

    Input lines must have the `customer_regions` array and the maps built from `RuleBook.listed`, in which
    this set's word indexes start at `first_word`.
    """

    rules: Sequence[Row]
    renamed: Mapping[str, str]
    first_word: int = 0

    def decide(self, *fields: str) -> Column:
        """Return a struct with the given string fields of the first matching rule; all null if none matches."""
        result_type = f"struct<{', '.join(f'{name}: string' for name in fields)}>"
        lookups = []
        for index, word in self.words().items():
            results = sql_constant(
                [{name: rule[name] for name in fields} for rule in word],
                f"array<{result_type}>",
            )
            # The length of the binary string gives the highest set bit; `get` returns null if no bit is set.
            lookups.append(
                f"get({results}, {RULES_PER_WORD + 1} - octet_length(bin({self._bits(index, word)})))"
            )
        return expr(f"coalesce({', '.join([*lookups, sql_constant({}, result_type)])})")

    def fitting(self) -> Column:
        """Return all rules that match the line as an array of bitmasks, which is cheap to group by."""
        return expr(
            f"CAST(array({', '.join(starmap(self._bits, self.words().items()))}) AS ARRAY<BIGINT>)"
        )

    def ids_of(self, mask_column: str) -> Column:
        """Decode a bitmask column produced by `fitting` into an array of rule IDs, in priority order."""
        ids = sql_constant([rule.rule_id for rule in self.rules], "array<bigint>")
        bit = f"getbit({mask_column}[int(place / {RULES_PER_WORD})], {RULES_PER_WORD} - place % {RULES_PER_WORD})"
        return expr(f"filter({ids}, (id, place) -> {bit} = 1)")

    def words(self) -> dict[int, Sequence[Row]]:
        """Split the rules into one chunk per bigint word, keyed by word index."""
        offsets = enumerate(range(0, len(self.rules), RULES_PER_WORD), self.first_word)
        return {
            index: self.rules[start : start + RULES_PER_WORD]
            for index, start in offsets
        }

    def _bits(self, word_index: int, word: Sequence[Row]) -> str:
        """Build the SQL expression for the bitmask of the rules in `word` that match the line."""
        rules_by_bit = {
            1 << (RULES_PER_WORD - position): rule for position, rule in enumerate(word)
        }
        code_exprs = {
            code: f"coalesce({self.renamed.get(code, code)}, '')"
            for code in CONDITION_COLUMNS
        }
        mask_exprs = [f"{sum(rules_by_bit)}L"]
        for condition, code in LIST_CONDITIONS.items():
            wildcard_mask = sum(
                bit for bit, rule in rules_by_bit.items() if rule[condition] is None
            )
            masks_by_value: dict[str, int] = {}
            for bit, rule in rules_by_bit.items():
                for value in set(rule[condition] or ()) - {None}:
                    masks_by_value[value] = (
                        masks_by_value.get(value, wildcard_mask) | bit
                    )
            if wildcard_mask == sum(rules_by_bit):
                continue
            if condition in JOINED_LIST_CONDITIONS:
                mask_exprs.append(
                    f"(coalesce({code}_rules[{word_index}], 0L) | {wildcard_mask}L)"
                )
            else:
                mask_lookup = sql_constant(masks_by_value, "map<string, bigint>")
                mask_exprs.append(
                    f"coalesce({mask_lookup}[{code_exprs[code]}], {wildcard_mask}L)"
                )
        for condition, template in PREDICATE_TEMPLATES.items():
            for value in sorted({rule[condition] for rule in word} - {None}):
                else_mask = sum(
                    bit
                    for bit, rule in rules_by_bit.items()
                    if rule[condition] != value
                )
                mask_exprs.append(
                    f"IF({template.format(**code_exprs, value=sql_literal(value))}, -1L, {else_mask}L)"
                )
        return " & ".join(mask_exprs)


@dataclass(frozen=True)
class RuleBook:
    """The rule sets that assign a line's business unit and market segment."""

    unit: RuleSet
    segment: RuleSet
    table: DataFrame

    @classmethod
    def load(cls, rules_df: DataFrame) -> "RuleBook":
        """Collect a `billing_rules` table, excluding the values of its joined lists. Row order does not matter."""
        empty_lists = {name: F.slice(name, 1, 0) for name in JOINED_LIST_CONDITIONS}
        rules = sorted(
            rules_df.withColumns(empty_lists).collect(), key=lambda rule: rule.rule_id
        )
        unit = RuleSet([rule for rule in rules if rule.rule_set == "unit"], {})
        segment = RuleSet(
            [rule for rule in rules if rule.rule_set == "segment"],
            RESTATED_CODE_COLUMNS,
            len(unit.words()),
        )
        return cls(unit, segment, rules_df)

    def listed(self) -> DataFrame:
        """Return the lookup table for the joined lists: the rule bitmask `bits` per `code`, `value` and `word`."""
        rule_bits = [
            (rule.rule_id, index, 1 << (RULES_PER_WORD - position))
            for index, word in (self.unit.words() | self.segment.words()).items()
            for position, rule in enumerate(word)
        ]
        ids, words, bits = (
            sql_constant([entry[i] for entry in rule_bits], "array<bigint>")
            for i in range(3)
        )
        map_entries = ", ".join(
            f"'{LIST_CONDITIONS[name]}', {name}" for name in JOINED_LIST_CONDITIONS
        )
        return (
            self.table.withColumn("place", expr(f"array_position({ids}, rule_id) - 1"))
            .selectExpr("place", f"explode(map({map_entries})) AS (code, list)")
            .filter("place >= 0")
            .selectExpr(
                "code",
                "explode(list) AS value",
                f"int({words}[place]) AS word",
                f"{bits}[place] AS bit",
            )
            .groupBy("code", "value", "word")
            .agg(bit_or("bit").alias("bits"))
        )

    @property
    def regions(self) -> list[str]:
        """The distinct customer regions referenced by any rule."""
        return sorted(
            {rule.customer_region for rule in [*self.unit.rules, *self.segment.rules]}
            - {None}
        )
