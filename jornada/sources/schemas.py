"""Declared schemas of the source tables.

Every reader passes one of these to ``spark.read.schema`` so that a file with
a drifting or inferred schema fails fast instead of silently changing types.
"""

HISTORY_BOUNDS = "dt_start timestamp_ntz, dt_end timestamp_ntz"

DDL = {
    "company_history": (
        "id bigint, parent_id bigint, partner_id bigint, landing_page_id bigint, name string, "
        "comercial_name string, legal_form string, email string, hierarchy_level string, "
        "allow_new_members boolean, community_type string, create_date timestamp_ntz, "
        + HISTORY_BOUNDS
    ),
    "partner_history": (
        "id bigint, name string, create_date timestamp_ntz, parent_id bigint, lang string, "
        "active boolean, zip string, city string, email string, is_company boolean, "
        "commercial_partner_id bigint, cooperator_type string, member boolean, "
        "coop_candidate boolean, effective_date date, company_hierarchy_level string, "
        "cooperator_register_number bigint, " + HISTORY_BOUNDS
    ),
    "memberships": (
        "id bigint, company_id bigint, partner_ref string, kind string, member boolean, "
        "effective_date date"
    ),
    "account_moves": (
        "id bigint, company_id bigint, partner_id bigint, journal_code string, move_type string, "
        "subscription_request_id bigint, state string, payment_state string, invoice_date date, "
        "amount_untaxed decimal(18,2), line_categories array<string>, "
        "line_contract_ids array<bigint>, write_date timestamp_ntz, " + HISTORY_BOUNDS
    ),
    "share_requests": (
        "id bigint, company_id bigint, partner_id bigint, state string, subscription_mode string, "
        "ordered_parts bigint, " + HISTORY_BOUNDS
    ),
    "pack_captures": (
        "captured_at timestamp_ntz, contract_id bigint, company_id bigint, "
        "community_company_id bigint, pack_type string, pack_code string, status string, "
        "date_start date, date_end date, successor_contract_id bigint, create_date timestamp_ntz"
    ),
    "place_history": (
        "id bigint, name string, address_txt string, description string, company_id bigint, "
        "map_id bigint, map_name string, landing_id bigint, category_name string, "
        "presenter_model_id bigint, status string, active boolean, "
        "completed_percentage decimal(18,4), key_submissions_target_reached boolean, "
        "key_group_activated boolean, postcode string, town string, province string, "
        "region string, geocode_status string, geo_street string, geo_postcode string, "
        "geo_town string, geo_lat double, geo_lon double, " + HISTORY_BOUNDS
    ),
    "lead_history": (
        "id bigint, place_id bigint, team_id bigint, active boolean, is_key_submission boolean, "
        "name string, create_date timestamp_ntz, " + HISTORY_BOUNDS
    ),
    "lead_answers": "submission_id bigint, key string, value string, " + HISTORY_BOUNDS,
    "usage_documents": (
        "id bigint, doc_type string, company_id bigint, state string, doc_date date, "
        "create_date timestamp_ntz"
    ),
    "energy_projects": (
        "id bigint, project_id bigint, company_id bigint, project_state string, "
        "power decimal(18,4), fee_contract_id bigint, provider_id bigint, service_active boolean, "
        "distribution_state string, supply_points array<string>, " + HISTORY_BOUNDS
    ),
    "postcodes": (
        "cp string, name_ccaa string, name_provincia string, name_comarca string, "
        "name_municipi string"
    ),
}

VERSIONED = [
    "company_history",
    "partner_history",
    "account_moves",
    "share_requests",
    "place_history",
    "lead_history",
    "lead_answers",
    "energy_projects",
]


def schema_of(name: str) -> str:
    """The declared schema of a source table, as a DDL string for ``spark.read.schema``."""
    return DDL[name]
