"""Models trained on the silver layer. Predictive models only use data dated before their cutoff."""
