"""The two forecasting models: numpy fitting code and the Spark steps that run it per ticker."""
