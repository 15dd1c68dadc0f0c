"""Explicit input table schemas, required by file streams and used by batch reads to skip schema inference."""

FEED_SCHEMAS = {
    "facilities": """
        facility_id string, facility_name string, city string, state_province string, country string,
        region string, facility_type string, square_footage int, employee_count int, opened_date date""",
    "equipment_inventory": """
        asset_id string, model_number string, equipment_type string, equipment_type_code string,
        manufacturer string, facility_id string, serial_number string, purchase_date date,
        purchase_price_usd double, warranty_expiration date, operational_status string,
        voltage_rating string, ip_rating string, last_inspection_date date, next_inspection_due date,
        install_location string""",
    "work_orders": """
        work_order_id string, asset_id string, work_order_type string, priority string, status string,
        created_at timestamp, scheduled_date date, completed_date date, technician_name string,
        description string, labor_hours double, parts_cost_usd double, downtime_hours double""",
    "manufacturer_contracts": """
        contract_id string, manufacturer string, contract_type string, start_date date, end_date date,
        annual_value_usd double, sla_response_hours int, contract_status string, primary_contact string,
        contact_email string""",
}

# Operational feeds. The first column of each is its documented primary key, which is not enforced.
FEEDS = tuple(FEED_SCHEMAS)

FILE_SCHEMA = "file_path string, file_modified_at timestamp, file_size_bytes bigint, file_content binary"

SCHEMAS = {
    **FEED_SCHEMAS,
    "report_files": FILE_SCHEMA,
    "library_files": FILE_SCHEMA,
    "certificate_letters": FILE_SCHEMA,
    "original_files": FILE_SCHEMA,
    "parsed_reports": "file_path string, file_size_bytes bigint, ingested_at timestamp, parsed_doc string",
    "extraction_replies": "file_path string, file_name string, replied_at timestamp, reply string",
    "prepared_documents": """
        file_path string, file_modified_at timestamp, file_size_bytes bigint, prepared_doc string""",
    "search_questions": """
        question_id bigint, asked_at timestamp, question string, folder string, route string""",
    "assistant_questions": "question_id bigint, asked_at timestamp, question string",
    "billing_usage": """
        record_id bigint, usage_start_time timestamp, usage_date date, sku_name string, cloud string,
        billing_origin_product string, usage_unit string, usage_quantity decimal(18,4),
        usage_metadata struct<dlt_pipeline_id: string>""",
    "list_prices": """
        sku_name string, cloud string, price_start_time timestamp, price_end_time timestamp,
        pricing struct<default: decimal(18,4)>""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Tables with one full document per row, which are expensive to process relative to their size.
FILE_TABLES = ("report_files", "library_files")
DOCUMENT_TABLES = (
    *FILE_TABLES,
    "certificate_letters",
    "original_files",
    "parsed_reports",
    "prepared_documents",
)
