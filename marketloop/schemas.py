"""Input table schemas as DDL strings."""

RAW_ORDERS_SCHEMA = """
    line_no bigint, order_id string, customer_id string, order_status string,
    order_purchase_timestamp string, order_approved_at string, order_delivered_carrier_date string,
    order_delivered_customer_date string, order_estimated_delivery_date string"""

RAW_ORDER_ITEMS_SCHEMA = """
    line_no bigint, order_id string, product_id string, seller_id string, price string, freight_value string"""

RAW_PAYMENTS_SCHEMA = """
    line_no bigint, order_id string, payment_type string, payment_installments string, payment_value string"""

# The "lenght" misspelling in two column names matches the headers in the source product file.
RAW_PRODUCTS_SCHEMA = """
    line_no bigint, product_id string, product_category_name string, product_name_lenght string,
    product_description_lenght string, product_photos_qty string, product_weight_g string,
    product_length_cm string, product_height_cm string, product_width_cm string"""

RAW_REVIEWS_SCHEMA = """
    line_no bigint, review_id string, order_id string, review_score string,
    review_comment_title string, review_comment_message string"""

CATEGORY_TRANSLATIONS_SCHEMA = (
    "line_no bigint, product_category_name string, product_category_name_english string"
)

AGENT_INSIGHTS_SCHEMA = """
    id bigint, created_at timestamp, agent_name string, question string, answer string,
    source_docs array<string>, metadata string, synced boolean"""

ANALYTICAL_RESULTS_SCHEMA = """
    id bigint, created_at timestamp, analysis_type string, result_summary string, result_data string,
    workspace string, consumed boolean"""

AGENT_CALLS_SCHEMA = """
    call_id bigint, called_at timestamp, kind string, agent_name string, question string, reply string,
    model string, workspace string"""

CRM_OPPORTUNITIES_SCHEMA = """
    seq bigint, opportunityid string, name string, estimatedvalue double, estimatedclosedate string,
    stepname string, statecode int, statuscode int,
    parentaccountid struct<accountid: string, name: string>,
    opportunity_customer_contacts array<struct<contactid: string, fullname: string>>, notes string"""

WORK_TEXTS_SCHEMA = (
    "seq bigint, sent_at timestamp, source string, text string, reviewed_type string"
)

SIGNAL_RULES_SCHEMA = "rule_ord bigint, signal_type string, keyword string"

RELEVANCE_LABELS_SCHEMA = "label_id bigint, judged_at timestamp, question string, document_id string, grade int"

SCHEMAS_BY_TABLE = {
    "raw_orders": RAW_ORDERS_SCHEMA,
    "raw_order_items": RAW_ORDER_ITEMS_SCHEMA,
    "raw_payments": RAW_PAYMENTS_SCHEMA,
    "raw_products": RAW_PRODUCTS_SCHEMA,
    "raw_reviews": RAW_REVIEWS_SCHEMA,
    "category_translations": CATEGORY_TRANSLATIONS_SCHEMA,
    "agent_insights": AGENT_INSIGHTS_SCHEMA,
    "analytical_results": ANALYTICAL_RESULTS_SCHEMA,
    "agent_calls": AGENT_CALLS_SCHEMA,
    "crm_opportunities": CRM_OPPORTUNITIES_SCHEMA,
    "work_texts": WORK_TEXTS_SCHEMA,
    "signal_rules": SIGNAL_RULES_SCHEMA,
    "relevance_labels": RELEVANCE_LABELS_SCHEMA,
}
