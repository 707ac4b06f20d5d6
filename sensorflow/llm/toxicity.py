"""Toxicity by a weighted grammar of clauses.

Three transducers, each reading what the one before it writes, run over every clause that holds an
abusive or threatening word.  The first turns words into symbols: insult, threat, target, negation or
reported speech.  The second marks abuse that a negation before it denies.  The state in which the third
ends is the kind of the clause, such as an insult at someone, and carries a weight.  A text's score is
the logistic function of the summed weights of the kinds of clauses it has.

Word lists for four languages are built in.  Further abusive words and word stems, and the weights of
the kinds of clauses, are learned from labelled texts.  So are families: beginnings of words that are
harmless by themselves, but abusive in a text with several different words of the family.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.executor import ship_by_value
from sensorflow.llm.simhash import simhash_groups
from sensorflow.llm.tables import WorkTables, labelled_sample

ship_by_value(__name__)

# Words by symbol, in English, German, French and Spanish.
INSULT = "idiot moron loser trash worthless stupid scum clown pathetic disgusting trottel abschaum connard ordure estúpido basura"
THREAT = "kill hurt destroy beat shoot burn umbringen töten verletzen tuer frapper détruire matar golpear destruir"
TARGET = "you your yours he she they them him her people du dich ihr euch tu toi vous ils tú te usted ellos"
NEGATION = "not no never nobody isn't aren't don't nicht kein keine nie pas jamais aucun nunca jamás ningún"
REPORTED = "said says wrote called quoted reported claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó"
SYMBOLS = {word: symbol for symbol, words in zip("ITANR", (INSULT, THREAT, TARGET, NEGATION, REPORTED))
           for word in words.split()}

# The moves of the second transducer: state, symbol read, then next state and symbol written.  Symbols
# without a move pass unchanged.  ``D`` is denied abuse.
SCOPE = {
    "open": {"N": ("denied", "N"), "R": ("reported", "R")},
    "denied": {"I": ("denied", "D"), "T": ("denied", "D"), "R": ("reported", "R")},
    "reported": {},
}
# The moves of the third: state, symbol read, next state.  Symbols without a move leave the state.
CLAUSE = {
    "start": {"A": "target", "I": "insult", "T": "threat", "D": "denied", "R": "speech"},
    "target": {"I": "insult at someone", "T": "threat at someone", "D": "denied", "R": "speech"},
    "speech": {"I": "reported", "T": "reported"},
    "insult": {"A": "insult at someone", "T": "threat", "R": "reported"},
    "insult at someone": {"T": "threat at someone", "R": "reported"},
    "threat": {"A": "threat at someone", "R": "reported"},
    "threat at someone": {"R": "reported"},
    "denied": {},
    "reported": {},
}
KINDS = ["insult", "insult at someone", "threat", "threat at someone", "denied", "reported"]
CLAUSE_ENDS = ".!?;:\n"
WORD = re.compile(r"[^\W_]+?n't|[^\W_]+")
# How many different words of a family make them abusive.
FAMILY_WORDS = 3


@dataclass
class ToxicityModel:
    """Learned abusive words (ending in ``$``), word stems and families, and the weight of each kind of clause.

    The weights before training make an insult or threat at someone toxic, and no other clause alone.
    """

    stems: list[str] = field(default_factory=list)
    bias: float = -4.0
    weights: list[float] = field(default_factory=lambda: [3.0, 4.5, 2.0, 4.5, 0.2, 0.5])
    families: list[str] = field(default_factory=list)

    def clauses(self, text: Column) -> Column:
        """Which of ``KINDS`` a text has clauses of, as ones and zeros."""
        stems, families = self.stems, self.families

        @F.pandas_udf("array<double>")
        def kinds(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            grammar = Grammar(stems, families)
            for batch in texts:
                yield batch.map(lambda t: np.minimum(grammar.count(t or ""), 1.0))

        return kinds(text)

    def score(self, text: Column) -> Column:
        """The probability that a text is toxic; null and empty texts have no clauses."""
        stems, families, bias, weights = self.stems, self.families, self.bias, np.array(self.weights)

        @F.pandas_udf("double")
        def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            grammar = Grammar(stems, families)
            for batch in texts:
                counts = np.array([grammar.count(t or "") for t in batch]).reshape(-1, len(KINDS))
                yield pd.Series(1 / (1 + np.exp(-(bias + (counts > 0) @ weights))))

        return scores(text)


class Grammar:
    """The composed transducers over one lexicon."""

    def __init__(self, stems: list[str], families: Iterable[str] = ()):
        self.stems = tuple(s for s in stems if not s.endswith("$"))
        self.words = {s[:-1] for s in stems if s.endswith("$")} | {w for w, s in SYMBOLS.items() if s in "IT"}
        self.families = frozenset(families)
        self.finder = ahocorasick.Automaton()
        for entry in {*self.stems, *self.words, *self.families}:
            self.finder.add_word(entry, entry)
        self.finder.make_automaton()

    def count(self, text: str) -> list[int]:
        """Clauses of each kind in the whole text."""
        text = text.lower().replace("\u2019", "'")
        hits = [(begin, last, entry) for last, entry in self.finder.iter(text)
                if not (begin := last - len(entry) + 1) or not text[begin - 1].isalnum()]
        related = self._related(text, hits)
        found, done = Counter(), 0
        for begin, last, entry in hits:
            if begin < done or not self._abusive(text, begin, last, entry, related):
                continue
            begin = max(done, 1 + max(text.rfind(end, done, begin) for end in CLAUSE_ENDS))
            done = min(at for end in CLAUSE_ENDS if (at := text.find(end, last)) >= 0 or (at := len(text)))
            found[self.kind(text[begin:done], related)] += 1
        return [found[kind] for kind in KINDS]

    def kind(self, clause: str, related: frozenset[str] = frozenset()) -> str:
        """The state in which a lower-case clause leaves the last transducer; ``related`` words are insults."""
        scope, state = "open", "start"
        for word in WORD.findall(clause):
            symbol = self._symbol(word, related)
            scope, symbol = SCOPE[scope].get(symbol, (scope, symbol))
            state = CLAUSE[state].get(symbol, state)
        return state

    def _related(self, text: str, hits: list[tuple[int, int, str]]) -> frozenset[str]:
        """The words of families of which the text has enough different ones."""
        words: dict[str, set[str]] = {}
        for begin, _, entry in hits:
            if entry in self.families:
                words.setdefault(entry, set()).add(WORD.match(text, begin)[0])
        return frozenset(word for family in words.values() if len(family) >= FAMILY_WORDS for word in family)

    def _abusive(self, text: str, begin: int, last: int, entry: str, related: frozenset[str]) -> bool:
        if entry in self.stems or (entry in self.words and not text[last + 1:last + 2].isalnum()):
            return True
        return entry in self.families and WORD.match(text, begin)[0] in related

    def _symbol(self, word: str, related: frozenset[str]) -> str:
        # A learned word never replaces a built-in one: threats need their targets.
        return SYMBOLS.get(word) or ("I" if word in self.words or word in related or word.startswith(self.stems) else "")


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic",
                 text_col: str = "text", sample_rows: int = 20_000) -> ToxicityModel:
    """Learn stems and weights from at most about ``sample_rows`` labelled documents, drawn at random.

    Null labels are left out.  With labels of one kind only, or none, the built-in word lists and weights
    stay.  So does the weight of each kind of clause that the sample lacks, in proportion to the bias.
    """
    tables = WorkTables(docs.sparkSession, "toxicity")
    sample = tables.keep(labelled_sample(tables, docs, labels, id_col, text_col, label_col, sample_rows), "sample")
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if toxic in (0, n):
        return ToxicityModel()
    stems, families = abusive_stems(sample, max(6, int(toxic / 100)))
    model = ToxicityModel(stems, families=families)
    seen = tables.keep(sample.select("label", model.clauses(F.col("text")).alias("kinds")), "kinds")
    fitted = LogisticRegression(labelCol="label", regParam=1e-4, maxIter=50).fit(
        seen.select("label", array_to_vector("kinds").alias("features")))
    examples = seen.agg(*[F.sum(F.col("kinds")[i]) for i in range(len(KINDS))]).first()
    # Grown like the bias, built-in weights still make the same clauses toxic.  Without a bias against
    # toxicity they need no growth.
    growth = fitted.intercept / model.bias if fitted.intercept < 0 else 1.0
    return ToxicityModel(model.stems, float(fitted.intercept), [
        float(w) if n else growth * built_in for w, n, built_in in zip(fitted.coefficients, examples, model.weights)],
        families)


def _beginnings(words: str, letters: int) -> Column:
    return F.transform(F.filter(words, lambda w: F.char_length(w) >= letters), lambda w: F.substring(w, 1, letters))


def abusive_stems(sample: DataFrame, least_texts: int) -> tuple[list[str], list[str]]:
    """Words and beginnings of words (4 to 7 letters) that stand almost only in toxic texts, and families.

    An entry needs ``least_texts`` toxic texts; a family needs as many with ``FAMILY_WORDS`` different words
    of it.  Copies and near copies with the same label count as one text that has the words of all, or
    else every word of a much copied toxic text would pass.
    """
    numbered = WorkTables(sample.sparkSession, "stems").keep(
        sample.withColumn("row", F.monotonically_increasing_id()), "numbered")
    copies = simhash_groups(numbered, "row").select("row", F.col("component_id").alias("copies"))
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    beginnings = [_beginnings("words", letters) for letters in (4, 5, 6, 7)]
    different = (numbered.join(copies, "row").select("label", "copies", F.explode(words).alias("word"))
                 .groupBy("label", "copies").agg(F.collect_set("word").alias("words")))
    entries = F.concat(F.transform("words", lambda w: F.concat(w, F.lit("$"))), *beginnings)
    related = F.col("words") >= FAMILY_WORDS
    counted = (different.select("label", "copies", F.explode(entries).alias("entry"))
               .groupBy("label", "copies", "entry").agg(F.count("*").alias("words"))
               .groupBy("entry").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"),
                                     F.sum(F.when(related, F.col("label"))).alias("toxic_related"),
                                     F.count_if(related).alias("n_related"))
               .select("entry", "toxic", "toxic_related", _almost_only("toxic", "n", least_texts).alias("alone"),
                       F.coalesce(_almost_only("toxic_related", "n_related", least_texts), F.lit(False)).alias("together"))
               .filter((F.col("alone") | F.col("together")) & (F.col("entry") != "$")))
    # The sample bounds the number of entries.
    found = counted.collect()
    return (_most_telling({r["entry"]: r["toxic"] for r in found if r["alone"]}),
            _most_telling({r["entry"]: r["toxic_related"] for r in found if not r["alone"]}))


def _almost_only(toxic: str, n: str, least_texts: int) -> Column:
    return (F.col(toxic) >= least_texts) & (F.col(toxic) >= 0.97 * F.col(n))


def _most_telling(found: dict[str, float]) -> list[str]:
    """Of entries that begin alike, the longest that covers the same toxic texts, else the shortest."""
    longer: dict[str, float] = {}
    for entry, texts in found.items():
        for start in _starts(entry):
            longer[start] = max(longer.get(start, 0), texts)
    chosen: dict[str, None] = {}
    for entry in sorted(found, key=lambda e: (len(e.rstrip("$")), e)):
        if longer.get(entry, 0) < found[entry] and not any(start in chosen for start in _starts(entry)):
            chosen[entry] = None
    return list(chosen)


def _starts(entry: str) -> list[str]:
    """The shorter entries with which this one may begin."""
    return [entry[:letters] for letters in (4, 5, 6, 7) if letters < len(entry)]
