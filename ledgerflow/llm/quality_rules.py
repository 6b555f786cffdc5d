"""Quality rules as a cascade: a document is rejected by the first rule that it
breaks, and cheap rules that reject much are tried first."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "\t\n\v\f\r "
SYMBOLS = "#*$%&|<>"


class Text:
    """Measures of one text, each worked out when first asked for.

    Words are parted by ASCII white space.  A null text is an empty one."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @cached_property
    def symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(WHITE_SPACE)]

    @cached_property
    def repeated_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words inside runs of three that occur more than once."""
        first: dict[tuple, int] = {}
        inside = bytearray(len(self.words))
        for i, run in enumerate(zip(self.words, self.words[1:], self.words[2:])):
            earlier = first.setdefault(run, i)
            if earlier != i:
                inside[earlier:earlier + 3] = inside[i:i + 3] = b"\1\1\1"
        return sum(inside)

    @cached_property
    def numbers(self) -> int:
        return sum(map(bytes.isdigit, self.words))

    @cached_property
    def capitals(self) -> int:
        return sum(map(str.isupper, self.text))


@dataclass(frozen=True)
class Rule:
    name: str
    breaks: Callable[[Text], bool]


#: Rules that always hold; the measures behind them are part of the report.
BASE_RULES = (
    Rule("too short", lambda t: len(t.words) < 50),
    Rule("repeats itself", lambda t: 100 * t.repeated_words > 50 * len(t.words)),
)
RULES = BASE_RULES + (
    Rule("full of symbols", lambda t: 10 * t.symbols > len(t.words)),
    Rule("repeats lines", lambda t: 10 * t.repeated_lines > 4 * len(t.lines)),
    Rule("words too short or long", lambda t: not 2 * len(t.words) <= t.word_chars <= 15 * len(t.words)),
    Rule("mostly numbers", lambda t: 10 * t.numbers > 3 * len(t.words)),
    Rule("shouting", lambda t: 10 * t.capitals > 3 * t.word_chars),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_docs: int = 1000, share: float = 0.05) -> list[Rule]:
    """Sort ``rules`` by documents rejected per second of work.

    Costs and rejections are measured on up to ``sample_docs`` documents, a
    random ``share`` of the first files that hold as many.  After each choice,
    only documents that the chosen rules let pass count.  The order affects
    speed, never which documents are kept."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                costs, broken = [], []
                for rule in rules:
                    view, start = Text(text), time.perf_counter()
                    broken.append(bool(rule.breaks(view)))
                    costs.append(time.perf_counter() - start)
                yield pd.DataFrame({"costs": [costs], "broken": [broken]})

    sample = docs.select("text").sample(share, seed=1).limit(sample_docs)
    measured = sample.mapInPandas(measure, "costs array<double>, broken array<boolean>").toPandas()
    if measured.empty:
        return list(rules)
    costs, broken = np.stack(measured["costs"]), np.stack(measured["broken"])
    left, order = list(range(len(rules))), []
    while left:
        gain = [(broken[:, i].sum() / max(costs[:, i].sum(), 1e-9), -costs[:, i].sum()) for i in left]
        best = left.pop(gain.index(max(gain)))
        order.append(rules[best])
        passed = ~broken[:, best]
        costs, broken = costs[passed], broken[passed]
    return order


def passes(text: Column, rules: list[Rule]) -> Column:
    """Whether a text keeps every rule; it stops at the first one broken."""

    @F.pandas_udf("boolean")
    def cascade(texts: pd.Series) -> pd.Series:
        return pd.Series([not any(rule.breaks(view) for rule in rules) for view in map(Text, texts)], dtype=bool)

    return cascade(text)


def quality_report(text: Column, rules: list[Rule]) -> Column:
    """Struct of the measures behind the base rules, ``base_failed``, and
    ``kept``, which runs the cascade on documents that keep the base rules."""
    measures = ("word_chars", "symbols", "repeated_lines", "repeated_words")
    schema = f"words long, {', '.join(f'{m} long' for m in measures)}, base_failed boolean, kept boolean"
    base = [rule.name for rule in BASE_RULES]
    others = [rule for rule in rules if rule.name not in base]

    @F.pandas_udf(schema)
    def report(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for view in map(Text, texts):
            failed = any(rule.breaks(view) for rule in BASE_RULES)
            kept = not failed and not any(rule.breaks(view) for rule in others)
            rows.append((len(view.words), *(getattr(view, m) for m in measures), failed, kept))
        return pd.DataFrame(rows, columns=["words", *measures, "base_failed", "kept"])

    return report(text)
