-- Versioned product dimension from daily catalog rows.
{{catalog_history}}
