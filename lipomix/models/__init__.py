"""Tree-based models of encapsulation efficiency, fitted with Spark ML."""
