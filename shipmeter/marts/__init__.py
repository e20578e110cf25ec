"""Lead-time and deploy-frequency data marts for dashboards."""
