"""Statistical models of wells and operators, fitted in Spark. Only coefficients are collected."""
