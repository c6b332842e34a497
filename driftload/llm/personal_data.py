"""Personal data by anchor expansion.

One pass of an Aho-Corasick automaton finds the few characters that personal
data can't do without: at-signs, digits, schemes and words such as IBAN. Around
each of them a small parser expands to the exact boundaries and checks what it
has found: number ranges, digit counts and check sums.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from driftload.llm.spans import Span, spans_of

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "ssn", "login", "address")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
ACCOUNT = re.compile(r"[\s:#]{0,4}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
SOCIAL = re.compile(r"[\s:#]{0,4}((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})(?![0-9-])")
LOGIN = re.compile(r"://([^\s/@:]+:[^\s/@]+)@[A-Za-z0-9.-]+")
BEFORE_STREET = re.compile(r"(?<![0-9A-Za-z])[0-9]{1,5}[A-Za-z]?(?:\x20[A-Z][A-Za-z'.-]{0,30}){1,4}$")

ANCHORS = {
    **{digit: "digit" for digit in "0123456789"}, "@": "at", "+": "plus", "://": "scheme",
    "IBAN": "account", "Iban": "account", "iban": "account", "SSN": "ssn", "ssn": "ssn", "Social Security": "ssn", "social security": "ssn",
    " Street": "street", " Avenue": "street", " Road": "street", " Boulevard": "street", " Lane": "street",
}


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts double, its digits added."""
    double = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (double + sum(map(int, digits[-1::-2]))) % 10 == 0


def valid_account(account: str) -> bool:
    """The check sum of international account numbers: the rearranged number leaves 1 when divided by 97."""
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def personal_span_finder() -> Callable[[str], list[Span]]:
    """The function that lists the spans of a text, by kind as in ``KINDS``, then by start."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word, anchor in ANCHORS.items():
        automaton.add_word(word, (anchor, len(word)))
    automaton.make_automaton()

    def find(text: str) -> list[Span]:
        found: list[Span] = []
        free = dict.fromkeys(KINDS, 0)  # where the next match of a kind may start

        def take(kind: str, start: int, end: int, valid: bool = True) -> None:
            free[kind] = end
            if valid:
                found.append((kind, start, end))

        for last, (anchor, size) in automaton.iter(text):
            at = last + 1 - size
            if anchor == "digit":
                if at >= free["ip"]:
                    if m := IP.match(text, at):
                        take("ip", at, m.end(), all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m.groups()))
                    else:  # nor can a match start at a later digit of this run
                        free["ip"] = DIGITS.match(text, at).end()
                if at >= free["card"] and (m := CARD.match(text, at)):
                    digits = NOT_DIGIT.sub("", m[0])
                    take("card", at, m.end(), 16 <= len(digits) <= 19 and passes_luhn(digits))
            elif anchor == "at":
                if m := DOMAIN.match(text, at):
                    start = at
                    while start > free["email"] and text[start - 1] in LOCAL_PART:
                        start -= 1
                    if start < at:
                        take("email", start, m.end())
            elif anchor == "plus":
                if at >= free["phone"] and (m := PHONE.match(text, at)):
                    take("phone", at, m.end(), 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15)
            elif anchor == "account":
                if (m := ACCOUNT.match(text, last + 1)) and valid_account(m[1]):
                    take("account", *m.span(1))
            elif anchor == "ssn":
                if m := SOCIAL.match(text, last + 1):
                    take("ssn", *m.span(1))
            elif anchor == "scheme":
                if m := LOGIN.match(text, at):
                    take("login", *m.span(1))
            elif not text[last + 1 : last + 2].isalnum():
                begin = max(free["address"], at - 140)
                if m := BEFORE_STREET.search(text[begin:at]):
                    take("address", begin + m.start(), last + 1)
        return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))

    return find


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text, ...), spans as code points with the end left out.

    Finds e-mail and IP addresses, card and phone numbers; after a cue also account
    numbers, social security numbers, logins in URLs and street addresses. Spans of one kind
    never overlap. A null text has no spans; repeated rows give repeated results.
    """
    return spans_of(docs, personal_span_finder)
