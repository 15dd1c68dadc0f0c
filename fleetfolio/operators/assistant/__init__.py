"""Answer tables of natural-language questions using the reports, the metric model, or both."""
