"""End-to-end refresh jobs that chain several materialized stages."""
