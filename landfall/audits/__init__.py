"""Data quality audits that check the star schema's assumptions."""
