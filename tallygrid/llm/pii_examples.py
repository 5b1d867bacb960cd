"""Synthetic training data to bootstrap the PII model on corpora without annotated spans.

Each sentence consists of a leading phrase, a value generated from a format, and an ending. Every kind of PII has hard
negatives (similar values that are not PII), so the trees must learn both format and context. Annotations from the
target corpus, alone or unioned with these examples, give a better model.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    replace,
    split,
    substring,
    transform,
    translate,
)

from tallygrid.functions.draws import hash_bucket
from tallygrid.llm.expressions import nested_literal
from tallygrid.llm.pii import luhn_remainder
from tallygrid.llm.rows import with_columns_once
from tallygrid.llm.spans import span

# The character set for each format placeholder. "=" is a Luhn check digit, and all other characters are literals.
PLACEHOLDERS = {
    "#": "0123456789",
    "%": "23456789",
    "&": "0123456789abcdef",
    "?": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
}


@dataclass(frozen=True)
class Template:
    """A sentence template for one ``kind`` of PII (None for negatives). The other fields are pipe-delimited choices."""

    kind: str | None
    formats: str
    phrases: str
    endings: str = "|.|, thanks.| if needed| and so on|\nBest wishes|; see below|!"


_NEUTRAL_PREFIXES = "|and then |as noted, |Anna Beispiel\n|it is |see "
_NON_PII_PREFIXES = (
    "order |invoice no. |ref: |ticket #|serial |part |tracking number |build |model "
)
_PHONE_FORMATS = "(%##) %##-####|%##-%##-####|%##.%##.####|1-8##-%##-####|0## #### ####|0% ## ## ## ##|+%% ### ### ###"
_DATE_FORMATS = (
    "19##-0%-1#|200#-1#-0%|1#/0%/19##|%/2#/19##|2#.0%.19##|0%.11.20##|%/%/##"
)

TEMPLATES = (
    Template(
        "email",
        "????? [at] ?????? [dot] com|????.???(at)?????.org|?????? at ????? dot net|????# @ ??????.de|???é?@?????.fr"
        "|????.??????@?????.com|????[at]????[dot]??|??? at ???? dot ??? dot edu|?ñ???.##@????#.???????.com",
        f"email: |contact |write to |reach me: |correo |{_NEUTRAL_PREFIXES}",
    ),
    Template(
        "email",
        "????.??? at ??????.com|????? at ????.org",
        "email: |mail |contact |write to |courriel ",
    ),
    Template(
        None,
        "???? at ??????.com|?????? at ????.org|??? at ?????.????|???? at #.##|????? @ ##.##",
        _NEUTRAL_PREFIXES,
    ),
    Template(
        None,
        "???? at ???.^????|???@#.#.#|????? at ##.##",
        f"contact |write |{_NEUTRAL_PREFIXES}",
    ),
    Template(
        "ip",
        "2001:&&&:&&&&:&&&&:&&&&:&&&:&&&&:&&&&|fe80::&&&&:&&&&:&&&&:&&&&|2a0#:&&&&::&&&"
        "|1##[.]%#[.]#[.]1##|%#[.]#[.]%#[.]%",
        f"IP |client |login from |address: |{_NEUTRAL_PREFIXES}",
    ),
    Template(
        None,
        "1#:3#:2#|%:0#:5#|#:#:#|???::add|0#:1#:4#:2#|::&&",
        f"at |from |server time |{_NEUTRAL_PREFIXES}",
    ),
    Template(
        "card",
        "4###.####.####.###=|4###########=|5### #### #### ###=|37## ###### ####=|4##############=|6###-####-####-###=",
        f"card |Visa: |credit card number |carte |{_NEUTRAL_PREFIXES}",
    ),
    Template(
        "card",
        "4### #### #### ####|5###############|################",
        "card |Visa |debit card no. |tarjeta ",
    ),
    Template(
        None,
        "################|#############|978-#-###-#####-#|############|##################",
        _NON_PII_PREFIXES,
    ),
    Template(
        None,
        "1############|978##########|### ### ### ###|20## 20## 20## 20##|################",
        _NEUTRAL_PREFIXES,
    ),
    Template(
        "phone",
        _PHONE_FORMATS,
        f"call |phone: |Tel. |fax |mobile |Telefon |{_NEUTRAL_PREFIXES}",
    ),
    Template(
        "phone",
        "%#########|%##-####|0##########|%## ### ###|00%% ### #######",
        "call |phone: |tel |cell |text me on ",
    ),
    Template(
        None,
        f"{_PHONE_FORMATS}|%#########|###-##-####|#########|^^## #### #### ####|####-#####",
        _NON_PII_PREFIXES,
    ),
    Template(
        None,
        "19##-20##|%######|%#########|#.##.####|%##.#####|## ## ##|1.#.#.####|%########|%##.%##.%##.%##",
        _NEUTRAL_PREFIXES,
    ),
    Template(
        None,
        "%## ### ###|%.###.###|%########|%#####.##",
        f"total |$|score |{_NEUTRAL_PREFIXES}",
        " EUR| km| bytes| people",
    ),
    Template(
        "national_id",
        "%##-##-####|1##-##-####",
        f"SSN |social security number |{_NEUTRAL_PREFIXES}",
    ),
    Template(
        "national_id",
        "#########|### ## ####",
        "SSN: |social security no. |tax id |taxpayer ",
    ),
    Template(
        "iban",
        "DE## #### #### #### #### ##|GB## ^^^^ #### #### #### ##|FR#########################|ES######################"
        "|NL##^^^^##########",
        f"IBAN |account: |transfer to |Konto |{_NEUTRAL_PREFIXES}",
    ),
    Template(
        None,
        "^^##^^#^##^^|^^##########|^^^^^^##^^#^^^#^^^^^|^^##^#^^#^^##^^^#^",
        f"{_NON_PII_PREFIXES}|{_NEUTRAL_PREFIXES}",
    ),
    Template(
        "birth_date",
        _DATE_FORMATS,
        "born |born on |DOB: |date of birth |geboren am |née le |nacido el ",
    ),
    Template(
        None,
        _DATE_FORMATS,
        f"on |released |updated |until |version |{_NEUTRAL_PREFIXES}",
    ),
)


def generate_annotated_sentences(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ground-truth ``spans``, deterministically for a given ``seed``."""

    def random_index(size: Column, *salts: Column) -> Column:
        return hash_bucket(size, lit(seed), "id", *salts).cast("int")

    def random_choice(field: str) -> Column:
        choices = split(col("template")[field], r"\|")
        return choices[random_index(F.size(choices), lit(field))]

    def fill_placeholder(character: Column, position: Column) -> Column:
        choices = coalesce(
            nested_literal(PLACEHOLDERS, "map<string, string>")[character], character
        )
        return substring(choices, random_index(length(choices), position) + 1, 1)

    schema = (
        "array<struct<kind: string, formats: string, phrases: string, endings: string>>"
    )
    templates = nested_literal([vars(template) for template in TEMPLATES], schema)
    rows = with_columns_once(
        spark.range(count), template=templates[random_index(lit(len(TEMPLATES)))]
    )
    value = array_join(
        transform(split(random_choice("formats"), ""), fill_placeholder), ""
    )
    rows = with_columns_once(
        rows,
        phrase=random_choice("phrases"),
        value=value,
        ending=random_choice("endings"),
    )
    check_digit = (10 - luhn_remainder(translate("value", "=", "0"))) % 10
    text = concat(
        "phrase", replace("value", lit("="), check_digit.cast("string")), "ending"
    )
    value_span = span(
        length("phrase"), length("phrase") + length("value"), col("template.kind")
    )
    spans = F.filter(array(value_span), lambda x: x["kind"].isNotNull())
    return rows.select(text.alias("text"), spans.alias("spans"))
