"""Contact data column functions: e-mail, phone, country, post code, province."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopshift.functions.text import once, strip

# E-mail shape the target shop accepts.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"

# ISO 3166-1 alpha-2 country codes (the 249 officially assigned codes), in
# alphabetical order.
ISO_COUNTRIES = (
    "AD AE AF AG AI AL AM AO AQ AR AS AT AU AW AX AZ BA BB BD BE BF BG BH BI BJ BL BM BN BO BQ BR BS "
    "BT BV BW BY BZ CA CC CD CF CG CH CI CK CL CM CN CO CR CU CV CW CX CY CZ DE DJ DK DM DO DZ EC EE "
    "EG EH ER ES ET FI FJ FK FM FO FR GA GB GD GE GF GG GH GI GL GM GN GP GQ GR GS GT GU GW GY HK HM "
    "HN HR HT HU ID IE IL IM IN IO IQ IR IS IT JE JM JO JP KE KG KH KI KM KN KP KR KW KY KZ LA LB LC "
    "LI LK LR LS LT LU LV LY MA MC MD ME MF MG MH MK ML MM MN MO MP MQ MR MS MT MU MV MW MX MY MZ NA "
    "NC NE NF NG NI NL NO NP NR NU NZ OM PA PE PF PG PH PK PL PM PN PR PS PT PW PY QA RE RO RS RU RW "
    "SA SB SC SD SE SG SH SI SJ SK SL SM SN SO SR SS ST SV SX SY SZ TC TD TF TG TH TJ TK TL TM TN TO "
    "TR TT TV TW TZ UA UG UM US UY UZ VA VC VE VG VI VN VU WF WS YE YT ZA ZM ZW"
).split()

# Post code pattern per (upper-case) country; other countries only need a
# non-blank post code.
POSTCODE_PATTERNS = {
    "US": r"^\d{5}(-\d{4})?$",
    "CA": r"^[A-Za-z]\d[A-Za-z] \d[A-Za-z]\d$",
    "GB": r"^[A-Z]{1,2}\d[A-Z\d]? ?\d[A-Z]{2}$",
    "AU": r"^\d{4}$",
    "DE": r"^\d{5}$",
    "FR": r"^\d{5}$",
    "IT": r"^\d{5}$",
    "ES": r"^\d{5}$",
    "JP": r"^\d{3}-\d{4}$",
}

# Countries whose addresses need a province.
PROVINCE_COUNTRIES = ("US", "CA", "GB", "AU")


def clean_email(c: Column) -> Column:
    """Lower-cased and trimmed."""
    return F.lower(strip(c))


def email_valid(c: Column) -> Column:
    return c.rlike(EMAIL_PATTERN)


def has_usable_email(c: Column) -> Column:
    """Not null, not empty and holding an '@'."""
    return c.isNotNull() & (c != "") & (F.instr(c, "@") > 0)


def clean_phone(c: Column) -> Column:
    """Keep digits and '+'; without a leading '+' drop leading zeros, then
    10 digits get '+1' and 11 digits starting with 1 get '+'.  Empty or null
    gives null."""
    def national(bare: Column) -> Column:
        return (F.when(F.char_length(bare) == 10, F.concat(F.lit("+1"), bare))
                .when((F.char_length(bare) == 11) & bare.startswith("1"), F.concat(F.lit("+"), bare))
                .when(bare != "", bare))

    return once(F.regexp_replace(c, r"[^\p{Nd}+]", ""), lambda kept: F.when(kept.startswith("+"), kept).otherwise(
        once(F.regexp_replace(kept, "^0+", ""), national)))


def phone_digit_count(c: Column) -> Column:
    return F.char_length(F.regexp_replace(c, r"[^\p{Nd}]", ""))


def is_iso_country(code_upper: Column) -> Column:
    return code_upper.isin(*ISO_COUNTRIES)


def postcode_matches(postcode: Column, country_upper: Column) -> Column:
    """Post code valid for its country; other countries need a non-blank one."""
    expr = None
    for country, pattern in POSTCODE_PATTERNS.items():
        cond = country_upper == country
        expr = F.when(cond, postcode.rlike(pattern)) if expr is None else expr.when(cond, postcode.rlike(pattern))
    return expr.otherwise(strip(postcode) != "")


def province_code(region_code: Column, region_name: Column, country_code: Column) -> Column:
    """``<country>-<part>``: region code, else region name; the part after the
    last '-', lower-cased, restricted to a-z0-9-, 'unknown' when empty.  Null
    when both region fields are null."""
    src = F.coalesce(region_code, region_name)
    part = F.lower(F.substring_index(src, "-", -1))
    part = F.regexp_replace(F.regexp_replace(part, "[^a-z0-9-]", ""), "-+", "-")
    part = F.regexp_replace(part, "^-+|-+$", "")
    part = once(part, lambda p: F.when(p == "", F.lit("unknown")).otherwise(p))
    return F.when(src.isNotNull(), F.concat_ws("-", country_code, part))
