"""JVM-native column expressions for parsing raw cells and periods and computing ratios."""
