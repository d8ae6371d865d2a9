"""The kinds of personal data: the pattern that proposes each, and what the labelers know about it.

The patterns are Java's. Their possessive loops and look-behinds change no match; they keep the
search linear and the stack flat on very long runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.llm.columns import let


def any_of(words: str) -> str:
    """Build a regex alternation from whitespace-separated entries."""
    return f"(?:{'|'.join(words.split())})"


# Gazetteers.
GIVEN_NAMES = any_of(
    """Ahmed Alice Ana Andreas Anna Antonio Barbara Bob Camille Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Fatima Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John José Joseph
    Juan Julia Jürgen Karen Klaus Laura Linda Lisa Louis Lucía Luis Lukas Manuel Maria María Marie Mark Mary Michael
    Michel Mohammed Monika Nathalie Olga Patricia Paul Pedro Peter Petra Philippe Pierre Priya Richard Robert Sabine
    Sarah Sofia Sophie Stefan Susan Thomas Ursula Wei William Wolfgang"""
)
PLACE_AND_ORG_WORDS = any_of(
    """Airport Avenue Bank Bay City College Company Corporation County Foundation Hospital Hotel Inc Institute Island
    Lake License Ltd Museum Park River Road Saint San Santa School Square Station Street University"""
)
STREET_WORDS = any_of(
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
)
EMAIL_TLDS = any_of("at ca ch com de edu es eu fr gov info io it net nl org uk us")
ROLE_MAILBOXES = any_of(
    "abuse admin contact info no-reply noreply postmaster sales support webmaster"
)
RESERVED_NETWORKS = any_of(r"0 10 127 169\.254 192\.168 255")
CARD_ISSUERS = any_of("2[2-7] 3[04-8] 4 5[1-5] 6[025]")
CALLING_CODES = any_of("1 3[0-49] 4[13-9] 5[245] 61 7 8[126] 91")
IBAN_COUNTRIES = any_of("AT BE CH CZ DE DK ES FI FR GB IE IT LU NL NO PL PT SE")
KEY_PREFIXES = any_of("AIza AKIA ghp_ glpat- sk- sk_live_ xox[abp]-")
TITLES = any_of("Dr Mr Mrs Ms Prof")
# Capitalised words that often precede a name but are not part of it.
GREETINGS = any_of(
    "Ask Call Contact Dear Frau Hello Herr Hi Madame Meet Monsieur Señor Señora Thanks The"
)

PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
NUMBER_NEGATIVE_CUES = (
    "article barcode invoice isbn item order part serial sku timestamp tracking"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), is_valid)


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


@dataclass(frozen=True)
class PiiKind:
    """A kind of personal data. `pattern` is tried only on texts in which `trigger` is found.

    A candidate that passes `check` is personal data for certain. One that fails it is dropped,
    unless it may still be reported `otherwise`, under that name. The labelers look in a candidate
    for its usual `layout`, for `listed` parts, which it may have to have (`must_be_listed`), and for
    `impersonal` ones; and before it for the words in `cues` and `counter_cues`.
    """

    name: str
    pattern: str
    trigger: str = "[0-9]"
    check: Callable[[Column], Column] | None = None
    otherwise: str | None = None
    layout: str | None = None
    listed: str | None = None
    must_be_listed: bool = False
    impersonal: str | None = None
    cues: str = ""
    counter_cues: str = NUMBER_NEGATIVE_CUES


VALIDATED_PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        check=lambda value: F.lit(True),
        layout=r"\.[A-Za-z]{2,12}$",
        listed=rf"(?i)\.{EMAIL_TLDS}$",
        impersonal=f"(?i)^{ROLE_MAILBOXES}@",
        cues="contact correo courriel e-mail email mail write",
        counter_cues="clone install scp ssh",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        check=_is_ip_address,
        layout=r"^[1-9][0-9]{0,2}(?:\.[0-9]{1,3}){3}$",
        impersonal=rf"^{RESERVED_NETWORKS}\.",
        cues="address client host ip login server",
        counter_cues="build chapter release section version",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        check=_is_card_number,
        otherwise="account",
        layout=r"^(?:[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})$",
        listed=f"^(?=(?:[ -]?[0-9]){{14,19}}$){CARD_ISSUERS}",
        cues="account amex card carte credit karte konto mastercard tarjeta visa",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=lambda value: F.length(_extract_digits(value)).between(10, 15),
        layout=r"^\+[1-9][0-9]{0,2}[ .-]?(?:\([0-9]{1,4}\))?[ .0-9-]{6,16}$",
        listed=rf"^\+{CALLING_CODES}",
        cues=PHONE_CUES,
    ),
)

PII_KINDS = (
    *VALIDATED_PII_KINDS,
    PiiKind(
        "localphone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        layout=r"^(?:\(|[0-9]{3}([.-])[0-9]{3}\1)",
        impersonal=r"^\(?8(?:00|55|66|77|88)",
        cues=PHONE_CUES,
    ),
    PiiKind(
        "ssn",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        layout=r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
        cues="security social ssn taxpayer",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        listed=f"^{IBAN_COUNTRIES}",
        must_be_listed=True,
        cues="account bank compte cuenta iban konto transfer",
    ),
    PiiKind(
        "secret",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
        layout=r"[A-Za-z0-9]{20}",
        listed=f"^{KEY_PREFIXES}",
        cues="api_key apikey bearer key passwd password secret token",
        counter_cues="checksum commit digest hash md5 revision sha1 sha256",
    ),
    PiiKind(
        "birthdate",
        r"(?i)[0-9](?<=(?:born|birth|birthday|dob)[ :a-z]{1,5}.)[0-9]{0,3}[./-][0-9]{1,2}[./-][0-9]{1,4}",
        cues="birth birthday born dob",
    ),
    PiiKind(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} {STREET_WORDS}\b",
        listed=f"{STREET_WORDS}$",
        cues="address deliver home lives resides ship",
    ),
    PiiKind(
        "person",
        rf"\p{{Lu}}(?<!\p{{L}}.)(?:\p{{Ll}}++(?<!\b{GREETINGS})(?: \p{{Lu}}\p{{Ll}}++(?<!\b{TITLES})){{1,2}}"
        rf"|(?<={TITLES}\. .)\p{{Ll}}++)",
        trigger="",
        listed=rf"^{GIVEN_NAMES}\b",
        must_be_listed=True,
        impersonal=rf"\b{PLACE_AND_ORG_WORDS}\b",
        cues="contact dear dr frau herr madame monsieur mr mrs ms name named patient prof señor señora signed",
        counter_cues="brand city company located near product town",
    ),
)
