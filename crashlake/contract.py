"""Declared column contracts of the published warehouse.

The source extracts arrive as CSV files whose header row names every cell.
Each published table is declared here once, as an ordered list of columns
with the rule that types it and the source header (or headers) it reads.
Every other module derives what it needs from these declarations: the
Spark schema, the projection that types a table, the error order, the
header check and the catalog.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

SCHEMA_VERSION = 2
CONVERTER_VERSION = "2"

# Rule names, with the Spark type each produces.
RULE_TYPES = {
    "text": "string",
    "int": "bigint",
    "real": "double",
    "bool": "boolean",
    "datetime": "timestamp_ntz",
    "date": "date",
    "time": "string",
    "clock": "string",
    "resolved": "string",
    "vehicle_number": "bigint",
    "make": "string",
    "color": "string",
    "color_secondary": "string",
}


def cell_name(header: str) -> str:
    """Lower-snake-case a source header: 'Collision Id' -> 'collision_id',
    'CHP555Version' -> 'chp555_version', 'IsAOIOneSameAsLocation' ->
    'is_aoi_one_same_as_location'."""
    text = header.strip()
    text = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", text)
    text = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", text)
    text = re.sub(r"[\s_]+", "_", text)
    return text.lower()


def normalize_header(header: str) -> str:
    """Collapse whitespace runs to one space, strip and lower-case a header cell."""
    return re.sub(r"\s+", " ", header).strip().lower()


@dataclass(frozen=True)
class Column:
    name: str
    rule: str
    sources: tuple[str, ...] = ()

    @property
    def spark_type(self) -> str:
        return RULE_TYPES[self.rule]

    @property
    def cells(self) -> tuple[str, ...]:
        return tuple(cell_name(h) for h in self.sources)


@dataclass(frozen=True)
class Table:
    name: str
    kind: str | None
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    headers: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    references: dict[str, str] = field(default_factory=dict)
    lookup_order: tuple[str, ...] = ()

    @property
    def width(self) -> int:
        return len(self.headers)

    @property
    def cell_names(self) -> list[str]:
        return [cell_name(h) for h in self.headers]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.spark_type}" for c in self.columns)


def _cols(spec: str) -> tuple[Column, ...]:
    """Parse 'name | rule | Header[ + Header]' lines."""
    out = []
    for line in spec.strip().splitlines():
        parts = [p.strip() for p in line.split("|")]
        name, rule = parts[0], parts[1]
        sources = tuple(h.strip() for h in parts[2].split("+")) if len(parts) > 2 and parts[2] else ()
        out.append(Column(name, rule, sources))
    return tuple(out)


# Source header rows of the three extract kinds, in the order the source writes them.
CRASH_HEADERS = (
    "Collision Id", "Report Number", "Report Version", "Is Preliminary", "NCIC Code",
    "Crash Date Time", "Crash Time Description", "Beat", "City Id", "City Code", "City Name",
    "County Code", "City Is Active", "City Is Incorporated", "Collision Type Code",
    "Collision Type Description", "Collision Type Other Desc", "Day Of Week",
    "DispatchNotified", "HasPhotographs", "HitRun", "IsAttachmentsMailed", "IsDeleted",
    "IsHighwayRelated", "IsTowAway", "JudicialDistrict", "MotorVehicleInvolvedWithCode",
    "MotorVehicleInvolvedWithDesc", "MotorVehicleInvolvedWithOtherDesc", "NumberInjured",
    "NumberKilled", "Weather 1", "Weather 2", "Road Condition 1", "Road Condition 2",
    "Special Condition", "LightingCode", "LightingDescription", "Latitude", "Longitude",
    "MilepostDirection", "MilepostDistance", "MilepostMarker", "MilepostUnitOfMeasure",
    "PedestrianActionCode", "PedestrianActionDesc", "PreparedDate",
    "Primary Collision Factor Code", "Primary Collision Factor Violation",
    "PrimaryCollisionFactorIsCited", "PrimaryCollisionPartyNumber", "PrimaryRoad",
    "ReportingDistrict", "ReportingDistrictCode", "ReviewedDate", "RoadwaySurfaceCode",
    "SecondaryDirection", "SecondaryDistance", "SecondaryRoad", "SecondaryUnitOfMeasure",
    "SketchDesc", "TrafficControlDeviceCode", "CreatedDate", "ModifiedDate", "IsCountyRoad",
    "IsFreeway", "CHP555Version", "IsAdditonalObjectStruck", "NotificationDate",
    "NotificationTimeDescription", "HasDigitalMediaFiles", "EvidenceNumber",
    "IsLocationReferToNarrative", "IsAOIOneSameAsLocation",
)

PARTY_HEADERS = (
    "PartyId", "CollisionId", "PartyNumber", "PartyType", "IsAtFault",
    "IsOnDutyEmergencyVehicle", "IsHitAndRun", "AirbagCode", "AirbagDescription",
    "SafetyEquipmentCode", "SafetyEquipmentDescription", "Special Information",
    "Other Associate Factor", "Inattention", "DirectionOfTravel", "StreetOrHighwayName",
    "SpeedLimit", "MovementPrecCollCode", "MovementPrecCollDescription",
    "SobrietyDrugPhysicalCode1", "SobrietyDrugPhysicalDescription1",
    "SobrietyDrugPhysicalCode2", "SobrietyDrugPhysicalDescription2", "GenderCode",
    "GenderDescription", "StatedAge", "DriverLicenseClass", "DriverLicenseStateCode",
    "RaceCode", "RaceDesc", "Vehicle1TypeId", "Vehicle1TypeDesc", "Vehicle1Year",
    "Vehicle1Make", "Vehicle1Model", "Vehicle1Color", "V1IsVehicleTowed", "Vehicle2TypeId",
    "Vehicle2TypeDesc", "Vehicle2Year", "Vehicle2Make", "Vehicle2Model", "Vehicle2Color",
    "V2IsVehicleTowed", "Lane", "ThruLanes", "TotalLanes", "IsDREConducted",
)

PERSON_HEADERS = (
    "CollisionId", "InjuredWitPassId", "StatedAge", "Gender", "Gender Desc", "Race",
    "Race Desc", "IsWitnessOnly", "IsPassengerOnly", "ExtentOfInjuryCode",
    "InjuredPersonType", "SeatPosition", "SeatPositionOther", "AirBagCode",
    "AirBagDescription", "SafetyEquipmentCode", "SafetyEquipmentDescription", "Ejected",
    "IsVOVCNotified", "PartyNumber", "SeatPositionDescription",
)

CRASHES = Table(
    name="crashes",
    kind="crashes",
    headers=CRASH_HEADERS,
    key=("collision_id",),
    not_null=("collision_id",),
    lookup_order=("crash_date",),
    columns=_cols("""
collision_id | int | Collision Id
report_number | text | Report Number
report_version | int | Report Version
is_preliminary | bool | Is Preliminary
ncic_code | text | NCIC Code
crash_date | date | Crash Date Time
crash_time | resolved | Crash Date Time + Crash Time Description
crash_time_description | clock | Crash Time Description
crash_time_merged | time | Crash Date Time
beat | text | Beat
city_id | int | City Id
city_code | text | City Code
city_name | text | City Name
county_code | int | County Code
city_is_active | bool | City Is Active
city_is_incorporated | bool | City Is Incorporated
collision_type_code | text | Collision Type Code
collision_type_description | text | Collision Type Description
collision_type_other_description | text | Collision Type Other Desc
day_of_week | text | Day Of Week
dispatch_notified | text | DispatchNotified
has_photographs | bool | HasPhotographs
hit_run | text | HitRun
is_attachments_mailed | bool | IsAttachmentsMailed
is_deleted | bool | IsDeleted
is_highway_related | bool | IsHighwayRelated
is_tow_away | bool | IsTowAway
judicial_district | text | JudicialDistrict
motor_vehicle_involved_with_code | text | MotorVehicleInvolvedWithCode
motor_vehicle_involved_with_description | text | MotorVehicleInvolvedWithDesc
motor_vehicle_involved_with_other_description | text | MotorVehicleInvolvedWithOtherDesc
number_injured | int | NumberInjured
number_killed | int | NumberKilled
weather_1 | text | Weather 1
weather_2 | text | Weather 2
road_condition_1 | text | Road Condition 1
road_condition_2 | text | Road Condition 2
special_condition | text | Special Condition
lighting_code | text | LightingCode
lighting_description | text | LightingDescription
latitude | real | Latitude
longitude | real | Longitude
milepost_direction | text | MilepostDirection
milepost_distance | real | MilepostDistance
milepost_marker | text | MilepostMarker
milepost_unit_of_measure | text | MilepostUnitOfMeasure
pedestrian_action_code | text | PedestrianActionCode
pedestrian_action_description | text | PedestrianActionDesc
prepared_date | datetime | PreparedDate
primary_collision_factor_code | text | Primary Collision Factor Code
primary_collision_factor_violation | text | Primary Collision Factor Violation
primary_collision_factor_is_cited | bool | PrimaryCollisionFactorIsCited
primary_collision_party_number | int | PrimaryCollisionPartyNumber
primary_road | text | PrimaryRoad
reporting_district | text | ReportingDistrict
reporting_district_code | text | ReportingDistrictCode
reviewed_date | datetime | ReviewedDate
roadway_surface_code | text | RoadwaySurfaceCode
secondary_direction | text | SecondaryDirection
secondary_distance | real | SecondaryDistance
secondary_road | text | SecondaryRoad
secondary_unit_of_measure | text | SecondaryUnitOfMeasure
sketch_description | text | SketchDesc
traffic_control_device_code | text | TrafficControlDeviceCode
created_date | datetime | CreatedDate
modified_date | datetime | ModifiedDate
is_county_road | bool | IsCountyRoad
is_freeway | bool | IsFreeway
chp_555_version | int | CHP555Version
is_additional_object_struck | bool | IsAdditonalObjectStruck
notification_date | date | NotificationDate
notification_time | resolved | NotificationDate + NotificationTimeDescription
notification_time_description | clock | NotificationTimeDescription
notification_time_merged | time | NotificationDate
has_digital_media_files | bool | HasDigitalMediaFiles
evidence_number | text | EvidenceNumber
is_location_refer_to_narrative | bool | IsLocationReferToNarrative
is_aoi_one_same_as_location | bool | IsAOIOneSameAsLocation
"""),
)

PARTIES = Table(
    name="parties",
    kind="parties",
    headers=PARTY_HEADERS,
    key=("party_id",),
    not_null=("party_id",),
    references={"collision_id": "crashes.collision_id"},
    lookup_order=("collision_id", "party_number"),
    columns=_cols("""
party_id | int | PartyId
collision_id | int | CollisionId
party_number | int | PartyNumber
party_type | text | PartyType
is_at_fault | bool | IsAtFault
is_on_duty_emergency_vehicle | bool | IsOnDutyEmergencyVehicle
is_hit_and_run | bool | IsHitAndRun
airbag_code | text | AirbagCode
airbag_description | text | AirbagDescription
safety_equipment_code | text | SafetyEquipmentCode
safety_equipment_description | text | SafetyEquipmentDescription
special_information | text | Special Information
other_associate_factor | text | Other Associate Factor
inattention | text | Inattention
direction_of_travel | text | DirectionOfTravel
street_or_highway_name | text | StreetOrHighwayName
speed_limit | int | SpeedLimit
movement_preceding_collision_code | text | MovementPrecCollCode
movement_preceding_collision_description | text | MovementPrecCollDescription
sobriety_drug_physical_code_1 | text | SobrietyDrugPhysicalCode1
sobriety_drug_physical_description_1 | text | SobrietyDrugPhysicalDescription1
sobriety_drug_physical_code_2 | text | SobrietyDrugPhysicalCode2
sobriety_drug_physical_description_2 | text | SobrietyDrugPhysicalDescription2
gender_code | text | GenderCode
gender_description | text | GenderDescription
stated_age | int | StatedAge
driver_license_class | text | DriverLicenseClass
driver_license_state_code | text | DriverLicenseStateCode
race_code | text | RaceCode
race_description | text | RaceDesc
lane | text | Lane
thru_lanes | int | ThruLanes
total_lanes | int | TotalLanes
is_dre_conducted | bool | IsDREConducted
"""),
)

PEOPLE = Table(
    name="injured_witness_passengers",
    kind="injuredwitnesspassengers",
    headers=PERSON_HEADERS,
    key=("injured_witness_passenger_id",),
    not_null=("injured_witness_passenger_id",),
    references={"collision_id": "crashes.collision_id"},
    lookup_order=("collision_id", "party_number"),
    columns=_cols("""
injured_witness_passenger_id | int | InjuredWitPassId
collision_id | int | CollisionId
party_number | int | PartyNumber
stated_age | int | StatedAge
gender_code | text | Gender
gender_description | text | Gender Desc
race_code | text | Race
race_description | text | Race Desc
is_witness_only | bool | IsWitnessOnly
is_passenger_only | bool | IsPassengerOnly
extent_of_injury_code | text | ExtentOfInjuryCode
injured_person_type | text | InjuredPersonType
seat_position | text | SeatPosition
seat_position_other | text | SeatPositionOther
seat_position_description | text | SeatPositionDescription
airbag_code | text | AirBagCode
airbag_description | text | AirBagDescription
safety_equipment_code | text | SafetyEquipmentCode
safety_equipment_description | text | SafetyEquipmentDescription
ejected | text | Ejected
is_vovc_notified | bool | IsVOVCNotified
"""),
)

# One inline vehicle group of a party record: output column, rule, and the
# header with {n} standing for the group number.
VEHICLE_GROUP = (
    ("type_id", "int", "Vehicle{n}TypeId"),
    ("type_description", "text", "Vehicle{n}TypeDesc"),
    ("year", "int", "Vehicle{n}Year"),
    ("make_raw", "text", "Vehicle{n}Make"),
    ("model", "text", "Vehicle{n}Model"),
    ("color_raw", "text", "Vehicle{n}Color"),
    ("is_towed", "bool", "V{n}IsVehicleTowed"),
)
VEHICLE_GROUPS = (1, 2)

VEHICLES = Table(
    name="vehicles",
    kind=None,
    key=("party_id", "vehicle_number"),
    not_null=("party_id", "vehicle_number"),
    references={"collision_id": "crashes.collision_id", "party_id": "parties.party_id"},
    lookup_order=("collision_id",),
    columns=_cols("""
party_id | int | PartyId
collision_id | int | CollisionId
vehicle_number | vehicle_number |
type_id | int | Vehicle{n}TypeId
type_description | text | Vehicle{n}TypeDesc
year | int | Vehicle{n}Year
make_raw | text | Vehicle{n}Make
make | make |
model | text | Vehicle{n}Model
color_raw | text | Vehicle{n}Color
color | color |
color_secondary | color_secondary |
is_towed | bool | V{n}IsVehicleTowed
"""),
)

METADATA_COLUMNS = (
    ("record_type", "string"),
    ("table_name", "string"),
    ("source_file", "string"),
    ("year_label", "string"),
    ("rows_read", "bigint"),
    ("rows_loaded", "bigint"),
    ("rows_skipped", "bigint"),
    ("orphan_rows", "bigint"),
    ("converter_version", "string"),
    ("loaded_at_utc", "timestamp"),
)
METADATA_NOT_NULL = ("record_type", "table_name", "converter_version", "loaded_at_utc")
METADATA_RECORD_TYPES = ("file_load", "orphan_count")

# The three source kinds, in load order, with the table each fills.
KIND_TABLES = {"crashes": CRASHES, "parties": PARTIES, "injuredwitnesspassengers": PEOPLE}
KINDS = tuple(KIND_TABLES)
SOURCE_TABLES = tuple(KIND_TABLES.values())
PUBLISHED_TABLES = (CRASHES, PARTIES, VEHICLES, PEOPLE)
TABLES_BY_NAME = {t.name: t for t in PUBLISHED_TABLES}
