"""A small invented city, whose results can be worked out by hand.

It has two square boroughs. Eastham has a north and a south ward, Westham has
one. All places, people and searches are made up for the tests.
"""

import os

from sightline.sources.tables import RAW_STOP_SCHEMA

NORTH, SOUTH, WEST, EDGE = (51.57, -0.05), (51.52, -0.05), (51.55, -0.15), (51.52, -0.1)
OUTSIDE, NOWHERE = (52.5, -1.0), (None, None)
BRITISH = "White - English/Welsh/Scottish/Northern Irish/British"
AFRICAN = "Black/African/Caribbean/Black British - African"
COLUMNS = ["source_file"] + [f.name for f in RAW_STOP_SCHEMA.fields]
SCHEMA = "source_file string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_STOP_SCHEMA.fields)


def searches(n, month, place, force="metropolitan", edition="2022-03", **values):
    row = {"source_file": f"{edition}/{month}/{month}-{force}-stop-and-search.csv", "type": "Person search",
           "date": f"{month}-15T12:00:00+00:00", "latitude": place[0], "longitude": place[1], "gender": "Male",
           "age_range": "18-24", "self_defined_ethnicity": BRITISH, "object_of_search": "Controlled drugs",
           "legislation": "Misuse of Drugs Act 1971 (section 23)", "outcome": "A no further action disposal"} | values
    return [tuple(row.get(c) for c in COLUMNS)] * n


STOPS = [
    *searches(6, "2022-03", NORTH),
    *searches(2, "2022-03", NORTH, outcome="Arrest"),
    *searches(3, "2022-03", SOUTH, self_defined_ethnicity=AFRICAN),
    *searches(3, "2022-01", WEST, outcome="Arrest"),
    *searches(1, "2022-01", EDGE),                         # on the boroughs' shared edge: the lower code wins
    *searches(2, "2022-01", NOWHERE),
    *searches(4, "2021-03", WEST),                         # before the window of twelve months
    *searches(2, "2022-03", OUTSIDE, force="btp"),         # fenced off
    *searches(1, "2022-03", SOUTH, force="btp"),
    *searches(2, "2022-03", SOUTH, gender="Unheard of"),   # breaks the vocabulary
    *searches(1, "2022-03", (151.0, -0.05)),               # breaks a coordinate bound
    *searches(1, "2022-03", SOUTH, date="2017-12-31T23:00:00+00:00"),   # before the first year
    *searches(1, "2022-03", SOUTH, date=""),
    *searches(5, "2022-03", SOUTH, force="kent"),          # another place's force
    *searches(9, "2022-01", WEST, edition="2019-06"),      # an older copy of a month
]


def square(code, name, level, west, south, east, north, parent=(None, None)):
    ring = [[west, south], [east, south], [east, north], [west, north], [west, south]]
    return code, name, level, *parent, "Polygon", f'{{"type": "Polygon", "coordinates": [{ring}]}}'


EASTHAM, WESTHAM = ("Q0901", "Eastham"), ("Q0902", "Westham")
AREAS = [
    square(*EASTHAM, "borough", -0.1, 51.5, 0.0, 51.6), square(*WESTHAM, "borough", -0.2, 51.5, -0.1, 51.6),
    square("Q0501", "North", "ward", -0.1, 51.55, 0.0, 51.6, EASTHAM),
    square("Q0502", "South", "ward", -0.1, 51.5, 0.0, 51.55, EASTHAM),
    square("Q0503", "West", "ward", -0.2, 51.5, -0.1, 51.6, WESTHAM),
    square("Q0101", "East hood", "neighbourhood", -0.1, 51.5, 0.0, 51.6),
    square("Q0102", "West hood", "neighbourhood", -0.2, 51.5, -0.1, 51.6),
]
PEOPLE = [("Eastham", "Male", "20", "White British", 1000.0), ("Westham", "Male", "20", "White British", 1000.0),
          ("Eastham", "Male", "20", "Black African", 500.0), ("Westham", "Male", "20", "Black African", 0.0),
          ("Greater London", "Male", "20", "White British", 2000.0), ("Greater London", "Male", "20", "Black African", 500.0)]


def build(spark, folder):
    """Write the city's tables into ``folder``."""
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))

    write("stop_records", STOPS, SCHEMA)
    write("area_boundaries", AREAS, "feature_code string, feature_name string, level string, parent_code string, "
                                    "parent_name string, geometry_type string, geometry string")
    write("area_units", [("Eastham", "E"), ("Westham", "W"), ("London", "London")], "borough string, unit string")
    write("population_sheets", [(*p, p[-1], p[-1]) for p in PEOPLE],
          "borough string, sex string, age string, ethnic_group string, pop_2021 double, pop_2022 double, pop_2023 double")
    write("stations", [(7, "Far", -0.19, 51.59), (9, "Twin", -0.05, 51.56), (8, "Twin two", -0.05, 51.56)],
          "osm_id long, name string, longitude double, latitude double")
