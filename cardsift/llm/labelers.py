"""Regex detectors for candidate PII spans, and the weak labelers that vote on each span.

The patterns use possessive quantifiers and start only where a match can begin, so they run in linear time without
overflowing the stack on very long runs of letters or digits. They find the same matches as a plain leftmost search.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELERS = ("format", "gazetteer", "cue", "boundary")
CONTEXT_CHARACTERS = 40

# Gazetteers: email providers, card issuer prefixes, country calling codes, access-key prefixes,
# street types and common given names.
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail outlook proton yahoo".split()
ISSUER_PREFIXES = "2[2-7] 3[04-8] 4 5[1-5] 6011 62 65".split()
CALLING_CODES = "1 7 20 27 3[0-469] 4[013-9] 5[1-8] 6[0-6] 8[1246] 9[0-58]".split()
KEY_PREFIXES = (
    "AIza AKIA ASIA ghp_ gho_ github_pat_ glpat- sk- sk_live_ xox[abp]-".split()
)
STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street Way".split()
)
GIVEN_NAMES = """
    Ahmed Alice Amit Andrew Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily
    Emma Fatima Francisco Hans Isabel James Jane Jean Jennifer Jessica John José Joseph Juan Julia Karen Klaus
    Laura Linda Lucas Maria María Marie Mary Matthew Michael Mohammed Olivia Patricia Paul Peter Pierre Priya
    Rahul Richard Robert Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
# Context words indicating that the following identifier refers to an object rather than a person.
NON_PII_CUES = "build checksum commit digest hash invoice isbn md5 order release serial sha1 sha256 sku version"


@dataclass(frozen=True)
class Detector:
    """A regex that finds candidate spans of one PII kind, with the labeling rules for that kind.

    Well-formed matches of a ``base`` detector are always PII, regardless of the other labelers' votes.
    ``trigger`` is a cheap prefilter pattern that every match implies; texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    trigger: str
    well_formed: Callable[[Column], Column]
    gazetteer: str
    cues: str
    base: bool = False

    def votes(
        self, span: Column, left_context: Column, right_context: Column
    ) -> list[Column]:
        """Return the vote of each of the ``LABELERS``: 1 for PII, -1 for non-PII, 0 to abstain."""

        def preceded_by(cues: str) -> Column:
            return left_context.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\W+(?:at|is|no|number|address))?\W*\z"
            )

        is_embedded = left_context.rlike(r"[\p{L}\p{N}/]\z") | right_context.rlike(
            r"^(?:[\p{L}\p{N}]|[.-][0-9])"
        )
        return [
            F.coalesce(2 * self.well_formed(span).cast("int") - 1, F.lit(0)),
            span.rlike(self.gazetteer).cast("int"),
            F.when(preceded_by(self.cues), 1)
            .when(preceded_by(_regex_alternation(NON_PII_CUES.split())), -1)
            .otherwise(0),
            -is_embedded.cast("int"),
        ]


def shape_features(span: Column, left_context: Column) -> list[Column]:
    """Return additional binary features for the span classifier that no labeler votes on."""
    features = [
        left_context.rlike(r"[=:]\s*[\"']?\z"),
        span.rlike(r"\p{Lu}"),
        span.rlike(r"[ -]"),
        F.length(span) > 24,
    ]
    return [feature.cast("int") for feature in features]


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _is_card(span: Column) -> Column:
    return F.length(_extract_digits(span)).between(14, 19) & F.call_function(
        "luhn_check", _extract_digits(span)
    )


def _is_ip(span: Column) -> Column:
    return F.forall(
        F.split(span, r"\."),
        lambda octet: octet.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)$"),
    )


def _regex_alternation(patterns: list[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        well_formed=lambda span: F.lit(True),
        gazetteer=rf"(?i)@{_regex_alternation(MAIL_PROVIDERS)}[0-9]*\.",
        cues="e-?mail|mailto|contact|write to|courriel|correo",
        base=True,
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        trigger="[0-9]",
        well_formed=_is_ip,
        gazetteer=r"^(?:10|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168)\.",
        cues="ip|host|client|server|login from",
        base=True,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        trigger="[0-9]",
        well_formed=_is_card,
        gazetteer=rf"^{_regex_alternation(ISSUER_PREFIXES)}[0-9 -]{{12,22}}$",
        cues="card|visa|mastercard|amex|carte|karte|tarjeta",
        base=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        trigger="[0-9]",
        well_formed=lambda span: F.length(_extract_digits(span)).between(10, 15),
        gazetteer=rf"^\+{_regex_alternation(CALLING_CODES)}[ (.-].{{7,16}}$",
        cues="phone|tel|mobile|fax|call|call me|telefon|téléphone|teléfono",
        base=True,
    ),
    Detector(
        "local_phone",
        r"(?<![0-9(])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        trigger="[0-9]",
        well_formed=lambda span: span.rlike(r"^\(?[2-9][0-9]{2}\W+[2-9]"),
        gazetteer=r"^\(?(?:202|206|212|213|305|312|404|415|416|512|617|713|718)",
        cues="phone|tel|mobile|fax|call|call me",
    ),
    Detector(
        "national_id",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        trigger="[0-9]",
        well_formed=lambda span: ~span.rlike("^(?:000|666|9)|-00-|-0000"),
        gazetteer=r"^(?!000|666)(?:[0-6]|7[0-6]|77[0-2])",
        cues="ssn|social security|tax id",
    ),
    Detector(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{16,}+",
        trigger="[0-9]",
        well_formed=lambda span: F.when(
            span.rlike(r"^[A-Z]{4}[A-Z0-9]{16}$|^[a-z_]{2,11}[_-][A-Za-z0-9]{20,}$"),
            True,
        ),
        gazetteer=f"^{_regex_alternation(KEY_PREFIXES)}",
        cues="token|password|passwd|pwd|secret|key|apikey|bearer",
    ),
    Detector(
        "address",
        r"(?<![\w.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}+",
        trigger="[0-9]",
        well_formed=lambda span: F.when(span.startswith("0"), False),
        gazetteer=rf" {_regex_alternation(STREET_TYPES)}\b",
        cues="address|lives|resides|ship to|adresse|dirección",
    ),
    Detector(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Dear|Mr|Mrs|Ms|Dr|Herr|Frau) \p{Lu}\p{Ll}++",
        trigger="",
        well_formed=lambda span: F.when(span.rlike(r"^(\S+) \1$"), False),
        gazetteer=f"^{_regex_alternation(GIVEN_NAMES)} ",
        cues="mr|mrs|ms|dr|dear|name|signed|patient",
    ),
)
