"""Statistical and predictive models fitted to the logs."""
