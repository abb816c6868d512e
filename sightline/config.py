"""Vocabularies, recodes and thresholds of the stop-and-search analyses.

Everything that names a category of the published stop records lives here, so
that the operators stay generic and a different vocabulary is one edit away.
"""

from __future__ import annotations

# The three forces whose records describe the city, keyed by the slug that
# appears in the raw file name.
FORCE_SLUGS = {
    "btp": "British Transport Police",
    "city-of-london": "City of London Police",
    "metropolitan": "Metropolitan Police Service",
}
TRANSPORT_FORCE = "British Transport Police"

# Columns of the cleaned stops table, in order.
STOP_COLUMNS = [
    "force",
    "type",
    "date",
    "latitude",
    "longitude",
    "gender",
    "age_range",
    "self_defined_ethnicity",
    "officer_defined_ethnicity",
    "legislation",
    "object_of_search",
    "outcome",
]

# Raw columns that the cleaned table leaves out.
DROPPED_RAW_COLUMNS = [
    "part_of_a_policing_operation",
    "policing_operation",
    "outcome_linked_to_object_of_search",
    "removal_of_more_than_just_outer_clothing",
]

# Columns whose letter case is normalised on ingest.
LOWERCASED_COLUMNS = ["gender", "object_of_search", "outcome"]

# Input contract: the allowed values of each categorical column.
SEARCH_TYPES = ["Person search", "Person and Vehicle search", "Vehicle search"]
PERSON_TYPES = ["Person search", "Person and Vehicle search"]
GENDERS = ["male", "female", "other"]
AGE_RANGES = ["under 10", "10-17", "18-24", "25-34", "over 34"]
SELF_DEFINED_ETHNICITIES = [
    "Asian/Asian British - Any other Asian background",
    "Asian/Asian British - Bangladeshi",
    "Asian/Asian British - Chinese",
    "Asian/Asian British - Indian",
    "Asian/Asian British - Pakistani",
    "Black/African/Caribbean/Black British - African",
    "Black/African/Caribbean/Black British - Any other Black/African/Caribbean background",
    "Black/African/Caribbean/Black British - Caribbean",
    "Mixed/Multiple ethnic groups - Any other Mixed/Multiple ethnic background",
    "Mixed/Multiple ethnic groups - White and Asian",
    "Mixed/Multiple ethnic groups - White and Black African",
    "Mixed/Multiple ethnic groups - White and Black Caribbean",
    "Other ethnic group - Any other ethnic group",
    "Other ethnic group - Not stated",
    "White - Any other White background",
    "White - English/Welsh/Scottish/Northern Irish/British",
    "White - Irish",
]
OFFICER_DEFINED_ETHNICITIES = ["Asian", "Black", "Other", "White"]
LEGISLATIONS = [
    "Criminal Justice Act 1988 (section 139B)",
    "Criminal Justice and Public Order Act 1994 (section 60)",
    "Deer Act 1991 (section 12)",
    "Firearms Act 1968 (section 47)",
    "Misuse of Drugs Act 1971 (section 23)",
    "Police and Criminal Evidence Act 1984 (section 1)",
    "Police and Criminal Evidence Act 1984 (section 6)",
    "Psychoactive Substances Act 2016 (s36(2))",
    "Wildlife and Countryside Act 1981 (section 19)",
]
OBJECTS_OF_SEARCH = [
    "anything to threaten or harm anyone",
    "article for use in theft",
    "articles for use in criminal damage",
    "controlled drugs",
    "crossbows",
    "evidence of offences under the act",
    "evidence of wildlife offences",
    "firearms",
    "fireworks",
    "goods on which duty has not been paid etc.",
    "offensive weapons",
    "psychoactive substances",
    "stolen goods",
]
# The 13 published outcomes plus the two that are recoded but not published.
OUTCOMES = [
    "a no further action disposal",
    "arrest",
    "caution (simple or conditional)",
    "community resolution",
    "khat or cannabis warning",
    "local resolution",
    "nothing found - no further action",
    "offender given drugs possession warning",
    "offender given penalty notice",
    "penalty notice for disorder",
    "summons / charged by post",
    "suspect arrested",
    "suspect summonsed to court",
    "offender cautioned",
    "suspected psychoactive substances seized - no further action",
]

# Vocabulary rules of the contract: column -> (allowed values, null allowed).
VOCABULARY_RULES = [
    ("force", list(FORCE_SLUGS.values()), False),
    ("type", SEARCH_TYPES, False),
    ("gender", GENDERS, True),
    ("age_range", AGE_RANGES, True),
    ("self_defined_ethnicity", SELF_DEFINED_ETHNICITIES, True),
    ("officer_defined_ethnicity", OFFICER_DEFINED_ETHNICITIES, True),
    ("legislation", LEGISLATIONS, True),
    ("object_of_search", OBJECTS_OF_SEARCH, True),
    ("outcome", OUTCOMES, True),
]

# The two powers that drive the analyses.
SECTION_1 = "Police and Criminal Evidence Act 1984 (section 1)"
SECTION_60 = "Criminal Justice and Public Order Act 1994 (section 60)"

# Raw object of search -> analysis object. Unlisted values pass through.
OBJECT_RECODE = {
    "controlled drugs": "drugs",
    "psychoactive substances": "drugs",
    "offensive weapons": "weapons",
    "anything to threaten or harm anyone": "weapons",
    "crossbows": "weapons",
    "articles for use in criminal damage": "other",
    "article for use in theft": "other",
    "evidence of wildlife offences": "other",
    "fireworks": "other",
    "goods on which duty has not been paid etc.": "other",
    "evidence of offences under the act": "unknown",
}
# Raw outcome -> analysis outcome. Unlisted values pass through.
OUTCOME_RECODE = {
    "suspect arrested": "arrest",
    "summons / charged by post": "charged by post",
    "suspect summonsed to court": "charged by post",
    "caution (simple or conditional)": "caution",
    "offender cautioned": "caution",
    "offender given penalty notice": "fixed penalty",
    "penalty notice for disorder": "fixed penalty",
    "community resolution": "community/local resolution",
    "local resolution": "community/local resolution",
    "khat or cannabis warning": "drugs warning",
    "offender given drugs possession warning": "drugs warning",
    "a no further action disposal": "no further action",
    "nothing found - no further action": "no further action",
    "suspected psychoactive substances seized - no further action": "no further action",
}
FIRST_ANALYSIS_YEAR = 2018

# Outcomes that are not a formal criminal-justice outcome.
NEGATIVE_OUTCOMES = ["no further action", "unknown"]
MAIN_OBJECTS = ["drugs", "firearms", "stolen goods", "weapons"]

# Weapons split by power, as labelled by the outcome analyses.
WEAPONS_S1_LABEL = "weapons (based on reasonable suspicion)"
WEAPONS_S60_LABEL = "weapons (based on authorisation)"
WEAPONS_S60_WEEKLY_LABEL = "weapons (based on s.60 authorisation)"

# Weapons split by power, as labelled by the area analyses.
WEAPONS_STRICT_S1 = "weapons under section 1"
WEAPONS_STRICT_S60 = "weapons under section 60"

# Population projection labels -> the stop records' self-defined ethnicity.
POPULATION_ETHNICITY = {
    "White British": "White - English/Welsh/Scottish/Northern Irish/British",
    "White Irish": "White - Irish",
    "Other White": "White - Any other White background",
    "White & Black Caribbean": "Mixed/Multiple ethnic groups - White and Black Caribbean",
    "White & Black African": "Mixed/Multiple ethnic groups - White and Black African",
    "White & Asian": "Mixed/Multiple ethnic groups - White and Asian",
    "Other Mixed": "Mixed/Multiple ethnic groups - Any other Mixed/Multiple ethnic background",
    "Black African": "Black/African/Caribbean/Black British - African",
    "Black Caribbean": "Black/African/Caribbean/Black British - Caribbean",
    "Other Black": "Black/African/Caribbean/Black British - Any other Black/African/Caribbean background",
    "Indian": "Asian/Asian British - Indian",
    "Pakistani": "Asian/Asian British - Pakistani",
    "Bangladeshi": "Asian/Asian British - Bangladeshi",
    "Chinese": "Asian/Asian British - Chinese",
    "Other Asian": "Asian/Asian British - Any other Asian background",
    "Arab": "Other ethnic group - Any other ethnic group",
    "Other Ethnic Group": "Other ethnic group - Any other ethnic group",
}
POPULATION_CITY = "Greater London"
POPULATION_CITY_LABEL = "London"
POPULATION_SUBTOTAL_AREAS = ["Inner London", "Outer London"]
POPULATION_ALL_AGES = "All ages"
POPULATION_SUBTOTAL_GROUPS = ["All persons", "BAME"]

# Names of the city's forces in the national annual returns.
HISTORICAL_FORCES = ["London, City of", "Metropolitan Police", "British Transport Police"]
HISTORICAL_FIRST_YEAR = 2009

# Area coding.
CITY_BOROUGH_PREFIX = "Q09"
CITY_LABEL = "London"

# Station name clean-up: ordered removals, each applied at most once.
STATION_REMOVALS = [
    r" Thameslink$",
    r"^London ",
    r" (Central|East|North|South|West)$",
    r" Terminal .*$",
    r" DLR$",
    r" Station$",
    r" for .*$",
    r"(?<=\w)\(+\)(?=\w)",
]
STATION_GATE_PREFIX = "Gates "

# Change classes of the headline sentence: right-closed upper bounds.
CHANGE_CLASSES = [
    (-0.05, "falling"),
    (-0.01, "falling slightly"),
    (0.01, "roughly constant"),
    (0.05, "increasing slightly"),
]
CHANGE_CLASS_TOP = "increasing"

# Broad groups of the self-defined ethnicity prefix.
CROSSTAB_GROUPS = [
    ("Asian/Asian British", "asian"),
    ("Black/African/Caribbean/Black British", "black"),
    ("Mixed/Multiple ethnic groups", "mixed"),
    ("Other ethnic group", "other"),
    ("White", "white"),
]
PROFILE_GROUPS = [
    ("Asian", "Asian/Asian British"),
    ("Black", "Black/Black British"),
    ("Mixed", "from multiple ethnic groups"),
    ("Other", "from another ethnic group"),
    ("White", "white"),
]
NOT_STATED = "Other ethnic group - Not stated"

MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
QUARTER_WORDS = ["first", "second", "third", "fourth"]
