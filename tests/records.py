"""One record made up for the tests."""

RECORD = {"age": 47, "workclass": "Local-gov", "education_num": 9, "marital_status": "Widowed",
          "occupation": "Transport-moving", "relationship": "Unmarried", "race": "Black", "sex": "Female",
          "capital_gain": 620, "capital_loss": 0, "hours_per_week": 36, "native_country": "Portugal"}
