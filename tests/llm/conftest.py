import os
import pathlib

# the workers that Spark starts import the library too
os.environ["PYTHONPATH"] = os.pathsep.join([str(pathlib.Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])
