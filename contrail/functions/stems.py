"""Stems of Russian words by the published Snowball algorithm. Other words stay as they are."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

#: The Russian stop words published with the Snowball stemmers.
STOP_WORDS = """и в во не что он на я с со как а то все она так его но да ты к у же вы за бы по только ее мне было вот от меня еще нет о из ему
теперь когда даже ну вдруг ли если уже или ни быть был него до вас нибудь опять уж вам сказал ведь там потом себя ничего ей может они тут где есть
надо ней для мы тебя их чем была сам чтоб без будто человек чего раз тоже себе под жизнь будет ж тогда кто этот говорил того потому этого какой
совсем ним здесь этом один почти мой тем чтобы нее кажется сейчас были куда зачем сказать всех никогда сегодня можно при наконец два об другой хоть
после над больше тот через эти нас про всего них какая много разве сказала три эту моя впрочем хорошо свою этой перед иногда лучше чуть том нельзя
такой им более всегда конечно всю между""".split()

# The algorithm's classes of endings: those that must follow а or я, and the others.
_GERUND = "в вши вшись", "ив ивши ившись ыв ывши ывшись"
_ADJECTIVE = "", "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею"
_PARTICIPLE = "ем нн вш ющ щ", "ивш ывш ующ"
_REFLEXIVE = "", "ся сь"
_VERB = ("ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно",
         "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены ить ыть ишь ую ю")
_NOUN = "", "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь ию ью ю ия ья я"
_GERUND, _ADJECTIVE, _PARTICIPLE, _REFLEXIVE, _VERB, _NOUN = (
    {ending: after for after, endings in zip((True, False), group) for ending in endings.split()}
    for group in (_GERUND, _ADJECTIVE, _PARTICIPLE, _REFLEXIVE, _VERB, _NOUN))

_FIRST_VOWEL = re.compile("[^аеиоуыэюя]*[аеиоуыэюя]")
_SECOND_REGION = re.compile("[^аеиоуыэюя]*[аеиоуыэюя]+[^аеиоуыэюя]+[аеиоуыэюя]+[^аеиоуыэюя]")


def _cut(part: str, endings: dict[str, bool]) -> str | None:
    """``part`` without its longest ending of a class, or None if that one may not go."""
    found = next((part[at:] for at in range(max(0, len(part) - 6), len(part)) if part[at:] in endings), None)
    if found is None or endings[found] and part[:-len(found)][-1:] not in ("а", "я"):
        return None
    return part[:-len(found)]


def russian_stem(word: str) -> str:
    """The stem of a lower-case word in which е stands for ё."""
    start = _FIRST_VOWEL.match(word)
    if not start:
        return word
    head, part, second = word[:start.end()], word[start.end():], _SECOND_REGION.match(word)
    left = _cut(part, _GERUND)
    if left is None:
        part = part if (left := _cut(part, _REFLEXIVE)) is None else left
        left = _cut(part, _ADJECTIVE)
        if left is not None:
            left = left if (shorter := _cut(left, _PARTICIPLE)) is None else shorter
        elif (left := _cut(part, _VERB)) is None:
            left = _cut(part, _NOUN)
    part = (part if left is None else left).removesuffix("и")
    noun = part.removesuffix("ь")
    if noun.endswith("ост") and second and len(head) + len(noun) - 3 >= second.end():
        part = noun[:-3]
    if part.endswith(("ейш", "ейше")):
        part = part.removesuffix("е")[:-3]
        return head + (part[:-1] if part.endswith("нн") else part)
    return head + (part[:-1] if part.endswith(("нн", "ь")) else part)


def _stems(words: pa.Array) -> pa.Array:
    """Each distinct word of a batch is cut once."""
    coded = words.flatten().dictionary_encode()
    stems = pa.array(map(russian_stem, coded.dictionary.to_pylist()), pa.string())
    return pa.ListArray.from_arrays(pc.subtract(words.offsets, words.offsets[0]), stems.take(coded.indices))


def stems_of(words):
    """The stems of an array column of lower-case words (no NULLs), in order."""
    def run(batch: pa.Array) -> pa.Array:
        return _stems(batch)
    return F.arrow_udf(run, "array<string>")(words)
