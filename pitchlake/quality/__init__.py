"""Data quality reporting: rejected rows, data profiles and stage layer audits."""
