"""Writers for detail tables, minute speeds, archives, forecasts, models and topics."""
