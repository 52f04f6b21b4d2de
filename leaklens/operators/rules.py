"""Alarm rules that users write as text, such as ``p3 < 1.5 AND verdict = 'OK'``.

A rule compares columns with numbers or texts (``= <> < <= > >=``, ``IS NULL``) and joins
comparisons with NOT, AND, OR and parentheses.  It is read into a column expression, never
pasted into SQL, so a rule can do nothing else.
"""

from __future__ import annotations

import re
from operator import eq, ge, gt, le, lt, ne

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

TOKEN = re.compile(r"\s*(?:(?P<text>'(?:[^']|'')*')|(?P<number>[-+]?\d+(?:\.\d+)?(?![\w.]))|(?P<word>[A-Za-z_]\w*)|(?P<sign><=|>=|<>|[=<>()]))")
COMPARE = {"=": eq, "<>": ne, "<": lt, "<=": le, ">": gt, ">=": ge}
KEYWORDS = {"AND", "OR", "NOT", "IS", "NULL"}
#: Parentheses and NOTs within each other.
DEEPEST = 100


class BadRule(ValueError):
    """A rule that is refused; the message says why."""


class _Rule:
    def __init__(self, text: str, schema: StructType) -> None:
        self.fields = {f.name.lower(): f for f in schema}
        self.tokens, at = [], 0
        while text[at:].strip():
            found = TOKEN.match(text, at)
            if not found:
                raise BadRule(f"cannot read {text[at:].strip()[:20]!r}")
            value = found[found.lastgroup]
            self.tokens.append(("key", value.upper()) if value.upper() in KEYWORDS else (found.lastgroup, value))
            at = found.end()
        self.tokens.reverse()
        self.depth = 0

    def _take(self, *wanted: str) -> str | None:
        """The next token if it is one of the ``wanted`` keywords or signs."""
        if self.tokens and self.tokens[-1][0] in ("key", "sign") and self.tokens[-1][1] in wanted:
            return self.tokens.pop()[1]
        return None

    def _need(self, wanted: str) -> None:
        if not self._take(wanted):
            raise BadRule(f"{wanted} expected {self._here()}")

    def _here(self) -> str:
        return f"before {self.tokens[-1][1]!r}" if self.tokens else "at the end"

    def whole(self) -> Column:
        rule = self.any_of()
        if self.tokens:
            raise BadRule(f"AND or OR expected {self._here()}")
        return rule

    def any_of(self) -> Column:
        rule = self.all_of()
        while self._take("OR"):
            rule = rule | self.all_of()
        return rule

    def all_of(self) -> Column:
        rule = self.one()
        while self._take("AND"):
            rule = rule & self.one()
        return rule

    def one(self) -> Column:
        self.depth += 1
        if self.depth > DEEPEST:
            raise BadRule("nested too deeply")
        if self._take("NOT"):
            rule = ~self.one()
        elif self._take("("):
            rule = self.any_of()
            self._need(")")
        else:
            rule = self.comparison()
        self.depth -= 1
        return rule

    def comparison(self) -> Column:
        if not self.tokens or self.tokens[-1][0] != "word":
            raise BadRule(f"column expected {self._here()}")
        name = self.tokens.pop()[1]
        field = self.fields.get(name.lower())
        if field is None:
            raise BadRule(f"no column {name}")
        if not isinstance(field.dataType, (NumericType, StringType)):
            raise BadRule(f"{field.name} is neither a number nor a text")
        if self._take("IS"):
            self._need("NULL")
            return F.col(field.name).isNull()
        sign = self._take(*COMPARE)
        if not sign:
            raise BadRule(f"comparison expected {self._here()}")
        if not self.tokens or self.tokens[-1][0] not in ("text", "number"):
            raise BadRule(f"number or text expected {self._here()}")
        kind, value = self.tokens.pop()
        if (kind == "number") != isinstance(field.dataType, NumericType):
            raise BadRule(f"{field.name} cannot be compared with {value}")
        literal = F.lit(value[1:-1].replace("''", "'")) if kind == "text" else F.lit(float(value) if "." in value or len(value) > 18 else int(value))
        return COMPARE[sign](F.col(field.name), literal)


def rule_condition(text: str, schema: StructType) -> Column:
    """The rule as a condition on rows of ``schema``; raises ``BadRule`` if it is refused."""
    return _Rule(text, schema).whole()


def rule_alarms(tests: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """``rule`` and ``test_id`` of every alarm; all rules are checked in one pass over the tests."""
    raised = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in conditions.items()]).cast("array<string>"))
    return tests.select(F.explode(raised).alias("rule"), "test_id")
