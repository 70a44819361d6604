"""Personal data in text: patterns, check digits and the words around them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundrecon.llm.spans import pattern_spans

#: Words shortly before a span that make its kind likelier.
CONTEXT = {
    "email": r"(?i)mail|contact|write|kontakt|correo|courriel",
    "ip": r"(?i)\bip\b|address|host|server|adresse",
    "card": r"(?i)card|visa|payment|karte|carte|tarjeta",
    "phone": r"(?i)phone|\btel|call|mobile|fax|telefon",
    "iban": r"(?i)iban|account|bank|konto|compte|cuenta",
    "national_id": r"(?i)\bssn\b|social security|tax id",
}
#: Score of a span that passed its checks without such a word; the word adds a fifth.
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "national_id": 0.3}
LEAST_SCORE = 0.5
_NEAR = 40

# Possessive repeats and the looks behind keep every search linear, also in very long runs.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _characters(value: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(value)), lambda k: F.substring(value, k, F.lit(1)))


def luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the end, every second digit counts double."""
    values = F.transform(_characters(F.reverse(digits)), lambda c, k: c.cast("int") * (1 + k % 2))
    return F.aggregate(values, F.lit(0), lambda total, x: total + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number leaves 1 when its first four characters go last and A is 10."""
    moved = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    return F.aggregate(_characters(moved), F.lit(0), lambda rest, c: F.when(
        c.between("0", "9"), (rest * 10 + F.ascii(c) - ord("0")) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)) == 1


def personal_spans(text: Column) -> Column:
    """E-mail and IP addresses, card, phone, account and national numbers, by kind and then start.

    Cards must pass the Luhn check and accounts the mod-97 check. ``score`` grows with a fitting
    word nearby, before or after; spans below ``LEAST_SCORE`` are left out, which are national
    numbers without such a word, as nothing else tells them from part numbers. Null and empty
    texts have no spans.
    """
    text = F.coalesce(text, F.lit(""))

    def spans(kind: str, pattern: str, keep=None, hint: str | None = None) -> Column:
        def score(_: Column, before: Column, after: Column) -> Column:
            near = F.concat(F.substring(before, -_NEAR, _NEAR), F.lit(" "), F.substring(after, 1, _NEAR)).rlike(CONTEXT[kind])
            return F.lit(SCORES[kind]) + F.when(near, 0.2).otherwise(0.0)

        found = pattern_spans(text, pattern, kind, keep, score, hint)
        return found if SCORES[kind] >= LEAST_SCORE else F.filter(found, lambda x: x["score"] >= LEAST_SCORE)

    small = r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]?)?$"
    return F.concat(
        spans("email", EMAIL, hint="@"),
        spans("ip", IP, lambda match: F.forall(F.split(match, r"\."), lambda part: part.rlike(small))),
        spans("card", CARD, lambda match: F.length(_digits(match)).between(16, 19) & luhn(_digits(match))),
        spans("phone", PHONE, lambda match: F.length(_digits(match)).between(8, 15), hint="+"),
        spans("iban", IBAN, lambda match: mod_97(F.regexp_replace(match, " ", ""))),
        spans("national_id", NATIONAL_ID))
